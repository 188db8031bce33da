with pairs as (
    select a.product_line_code, $month(a.as_of_date) as calendar_month,
        ifnull(b.policy_status, 'ABSENT') as was, a.policy_status as became,
        ifnull(b.annual_premium, 0) as old_premium, ifnull(a.annual_premium, 0) as new_premium
    from month_end_states a
    left join month_end_states b
        on b.policy_id = a.policy_id and b.as_of_date = $month(a.as_of_date) - 1
),
causes as (
    select product_line_code, calendar_month,
        sum(old_premium) filter (was = 'ACTIVE') as opening_premium,
        sum(new_premium) filter (was != 'ACTIVE' and became = 'ACTIVE') as new_business,
        sum(new_premium - old_premium) filter (was = 'ACTIVE' and became = was) as endorsements,
        sum(old_premium) filter (was = 'ACTIVE' and became = 'CANCELLED') as cancellations,
        sum(old_premium) filter (was = 'ACTIVE' and became = 'EXPIRED') as expiries,
        sum(new_premium) filter (became = 'ACTIVE') as closing_premium
    from line_months
    left join pairs using (product_line_code, calendar_month)
    group by all
)
select product_line_code, calendar_month,
    coalesce(columns(* exclude (product_line_code, calendar_month)), 0)::decimal(18, 2)
from causes
