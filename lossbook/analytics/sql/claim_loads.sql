-- One header per claim and load time, with the time at which the next one arrived.
select *, lead(_loaded_at) over (partition by claim_id order by _loaded_at) as replaced_at
from (
    select distinct on (claim_id, _loaded_at) *
    from clean_claims
    order by claim_number desc, policy_id desc, loss_date desc, reported_date desc,
        closed_date desc, claim_status desc, cause_of_loss desc, case_reserve desc,
        is_reported_date_corrected desc, is_reserve_corrected desc
)
