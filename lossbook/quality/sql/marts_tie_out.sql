with amounts as (
    select 'written_premium' as measure, product_line_code, written_premium as amount,
        year(calendar_month) in (2024, 2025) as on_grid
    from fct_premium_earned
    union all
    select 'earned_premium', product_line_code, earned_premium, year(calendar_month) in (2024, 2025)
    from fct_premium_earned
    union all
    select 'paid_loss', product_line_code, payment_amount, year(payment_month) in (2024, 2025)
    from fct_claim_payments
    union all
    select 'incurred_loss', product_line_code, incurred_loss, year(accident_month) in (2024, 2025)
    from fct_claims
    union all
    select 'claim_count', product_line_code, 1, year(accident_month) in (2024, 2025) from fct_claims
    union all
    select 'open_claim_count', product_line_code, 1, days_open between 0 and 100000
    from fct_claims where is_open
),
placed as (
    select measure, amount,
        if(l.product_line_code is null, amount, 0) as lineless,
        if(l.product_line_code is not null and on_grid is not true, amount, 0) as outside
    from amounts
    left join stg_product_lines l using (product_line_code)
),
published(measure, mart_total) as (
    select 'written_premium', $total(written_premium) from loss_ratio_monthly
    union all select 'earned_premium', $total(earned_premium) from loss_ratio_monthly
    union all select 'paid_loss', $total(paid_loss) from loss_ratio_monthly
    union all select 'incurred_loss', $total(incurred_loss) from loss_ratio_monthly
    union all select 'claim_count', $total(claim_count) from loss_ratio_monthly
    union all select 'open_claim_count', $total(open_claim_count) from claims_aging
)
select measure, $total(amount) as fact_total, mart_total,
    $total(lineless) as unknown_line, $total(outside) as off_grid, 0::decimal(18, 2) as unexplained
from published
left join placed using (measure)
group by all
