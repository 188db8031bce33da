with observations as (
    select * from $seen_on(policy_state_as_of, 2025-10-31)
    union all select * from $seen_on(policy_state_as_of, 2025-11-30)
    union all select * from policy_state_as_of
),
openings as (
    select *
    from observations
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
