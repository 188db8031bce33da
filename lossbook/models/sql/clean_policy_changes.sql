select
    $trim(change_id) as change_id,
    $trim(policy_id) as policy_id,
    $date(change_effective_date) as change_effective_date,
    $code(change_type) as change_type,
    $dollars(new_annual_premium_cents) as new_annual_premium,
    $dollars(new_coverage_limit_cents) as new_coverage_limit,
    $dollars(new_deductible_cents) as new_deductible,
    _loaded_at
from policy_changes
