with moves as (
    select product_line_code, $month(valid_from) as moved_in, reserve_change as amount
    from claim_reserve_history
    join claims_enriched using (claim_id)
),
balances as (
    select product_line_code, calendar_month, earned_premium, paid_loss,
        ifnull(sum(amount) filter (moved_in < calendar_month), 0)::decimal(18, 2)
            as opening_reserve,
        ifnull(sum(amount) filter (moved_in = calendar_month), 0)::decimal(18, 2)
            as reserve_change,
        ifnull(sum(amount) filter (moved_in <= calendar_month), 0)::decimal(18, 2)
            as closing_reserve
    from loss_ratio_monthly
    left join moves using (product_line_code)
    group by all
)
select *,
    (paid_loss + reserve_change)::decimal(18, 2) as calendar_incurred,
    $ratio(calendar_incurred, earned_premium) as calendar_loss_ratio
from balances
