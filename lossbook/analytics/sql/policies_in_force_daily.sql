-- Lists every day on which each event is its policy's latest.
with spans as (
    select *,
        lead(version_start_date) over (partition by policy_id order by event_number) as next_day
    from policy_versions
    where version_start_date is not null
),
active_days as (
    select product_line_code, policy_id, annual_premium, coverage_limit,
        unnest(range(
            greatest(version_start_date, date '2023-01-01'),
            least(next_day, expiration_date, date '2027-01-01'),
            interval 1 day
        ))::date as date_day
    from spans
    where not is_cancelled
)
select product_line_code, date_day, count(policy_id) as policies_in_force,
    $total(annual_premium) as premium_in_force, $total(coverage_limit) as limit_in_force
from (select *, unnest((select list(date_day) from dim_date)) as date_day from stg_product_lines)
left join active_days using (product_line_code, date_day)
group by all
