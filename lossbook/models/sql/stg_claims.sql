select distinct on (claim_id) *
from clean_claims
order by _loaded_at desc, claim_number desc, policy_id desc, loss_date desc, reported_date desc,
    closed_date desc, claim_status desc, cause_of_loss desc, case_reserve desc,
    is_reported_date_corrected desc, is_reserve_corrected desc
