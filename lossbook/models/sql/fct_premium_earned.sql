with months as (
    select policy_id, calendar_month, sum(written_premium) as written, sum(earned_premium) as earned
    from premium_earned_monthly
    group by all
)
select
    md5(policy_id || '|' || $text(calendar_month)) as premium_month_sk,
    policy_id, customer_id,
    md5($text(customer_id)) as customer_sk,
    product_line_code, calendar_month,
    written::decimal(18, 2) as written_premium,
    earned::decimal(18, 2) as earned_premium,
    (sum(written) over to_date)::decimal(18, 2) as cumulative_written_premium,
    (sum(earned) over to_date)::decimal(18, 2) as cumulative_earned_premium
from months
join stg_policies p using (policy_id)
window to_date as (partition by policy_id order by calendar_month nulls last)
