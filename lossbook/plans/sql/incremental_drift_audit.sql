with kept as (select * exclude (run_number) from payments_incremental_load),
stale as (select * from kept except select * from fct_claim_payments),
fresh as (select * from fct_claim_payments except select * from kept)
select payment_id,
    case
        when stale.payment_sk is null then 'MISSING'
        when fresh.payment_sk is null then 'EXTRA'
        else 'CHANGED'
    end as drift,
    ifnull(fresh.claim_id, stale.claim_id) as claim_id,
    stale.payment_amount as stored_amount,
    fresh.payment_amount as refreshed_amount,
    (ifnull(refreshed_amount, 0) - ifnull(stored_amount, 0))::decimal(18, 2) as correction
from stale
full join fresh using (payment_id)
