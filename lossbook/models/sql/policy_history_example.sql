select policy_id, version_number, policy_status, annual_premium, coverage_limit, deductible,
    effective_from, effective_to, is_current
from dim_policy d
semi join (
    select policy_id from dim_policy group by all having count(*) >= 3 order by all limit 1
) chosen using (policy_id)
