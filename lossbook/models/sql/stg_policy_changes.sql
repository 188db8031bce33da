select distinct on (change_id) *
from clean_policy_changes
order by _loaded_at desc, policy_id desc, change_effective_date desc, change_type desc,
    new_annual_premium desc, new_coverage_limit desc, new_deductible desc
