select distinct on (premium_id) *
from clean_premiums
order by _loaded_at desc, policy_id desc, installment_number desc, coverage_start_date desc,
    coverage_end_date desc, written_premium desc
