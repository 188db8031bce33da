with events as (
    select policy_id, effective_date as day, 'BIND' as event_type, 0 as event_order,
        null as change_id, bound_annual_premium as premium, bound_coverage_limit as cover,
        bound_deductible as excess
    from stg_policies
    union all
    select policy_id, change_effective_date, change_type, 1,
        change_id, new_annual_premium, new_coverage_limit, new_deductible
    from stg_policy_changes
)
select
    md5(policy_id || '|' || $text(day) || '|' || event_order) as policy_event_sk,
    policy_id,
    (count(*) over so_far)::int as event_number,
    policy_number, customer_id, product_line_code, sales_channel, effective_date, expiration_date,
    day as version_start_date,
    event_type,
    event_order,
    last_value(premium ignore nulls) over so_far as annual_premium,
    last_value(cover ignore nulls) over so_far as coverage_limit,
    last_value(excess ignore nulls) over so_far as deductible,
    count(*) filter (event_type = 'CANCELLATION') over so_far > 0 as is_cancelled,
    if(event_type = 'CANCELLATION', day, null) as cancellation_date
from events
join stg_policies p using (policy_id)
window so_far as (
    partition by policy_id order by day nulls last, event_order, change_id
    rows unbounded preceding
)
