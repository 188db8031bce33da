with months as (
    select m.product_line_code, calendar_month as accident_month, earned_premium, target_loss_ratio,
        1 / ifnull(product(incurred_link), 1) as share_reported
    from loss_ratio_monthly m
    left join link_ratios l
        on l.product_line_code = m.product_line_code
        and age >= date_diff('month', calendar_month, $as_of)
    group by all
)
select months.*,
    ifnull(c.incurred_to_date, 0) as incurred_to_date,
    ifnull(incurred_ultimate, 0) / nullif(earned_premium, 0) as chain_ladder_ratio,
    ifnull(c.incurred_to_date, 0) / nullif(earned_premium, 0)
        + target_loss_ratio * (1 - share_reported) as bornhuetter_ferguson_ratio
from months
left join chain_ladder_reserves c using (product_line_code, accident_month)
