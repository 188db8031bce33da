select
    $trim(premium_id) as premium_id,
    $trim(policy_id) as policy_id,
    installment_number,
    $date(coverage_start_date) as coverage_start_date,
    $date(coverage_end_date) as coverage_end_date,
    $dollars(written_premium_cents) as written_premium,
    _loaded_at
from premiums
