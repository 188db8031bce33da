with cells as (
    select g.*, premium.*, paid.*, incurred.*
    from line_months g,
    lateral (
        select $total(written_premium) as written, $total(earned_premium) as earned
        from fct_premium_earned f
        where f.product_line_code = g.product_line_code and f.calendar_month = g.calendar_month
    ) premium,
    lateral (
        select $total(payment_amount) as paid_loss
        from fct_claim_payments f
        where f.product_line_code = g.product_line_code and payment_month = g.calendar_month
    ) paid,
    lateral (
        select $total(incurred_loss) as incurred_loss, count(*) as claim_count
        from fct_claims f
        where f.product_line_code = g.product_line_code and accident_month = g.calendar_month
    ) incurred
),
rolled as (
    select *,
        (sum(earned) over one_year)::decimal(18, 2) as year_earned,
        (sum(incurred_loss) over one_year)::decimal(18, 2) as year_incurred
    from cells
    window one_year as (partition by product_line_code order by calendar_month rows 11 preceding)
)
select
    md5(product_line_code || '|' || calendar_month) as loss_ratio_month_sk,
    calendar_month, product_line_code, product_line_name, line_of_business,
    written as written_premium,
    earned as earned_premium,
    paid_loss, incurred_loss, claim_count,
    $ratio(paid_loss, earned) as paid_loss_ratio,
    $ratio(incurred_loss, earned) as incurred_loss_ratio,
    year_earned as rolling_12m_earned_premium,
    year_incurred as rolling_12m_incurred_loss,
    $ratio(year_incurred, year_earned) as rolling_12m_loss_ratio,
    target_loss_ratio,
    $ratio(year_incurred - target_loss_ratio * year_earned, year_earned)
        as rolling_12m_variance_to_target
from rolled
