with openings as (
    select *
    from month_end_states
    where as_of_date >= date '2024-01-31'
    qualify (annual_premium, coverage_limit, deductible, policy_status) is distinct from
        lag((annual_premium, coverage_limit, deductible, policy_status))
            over (partition by policy_id order by as_of_date)
)
select
    *,
    md5(policy_id || '|' || as_of_date) as version_id,
    state_updated_at as valid_from,
    lead(state_updated_at) over (partition by policy_id order by as_of_date) as valid_to
from openings
