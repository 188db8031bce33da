-- The payment fact after the closes of November and December.
with november_payments as (select * from $seen_on(fct_claim_payments, 2025-11-30)),
december_batch as (
    select * from fct_claim_payments
    where _loaded_at
        > (select ifnull(max(_loaded_at), '-infinity') - interval 72 hour from november_payments)
)
select * from december_batch
union all
select * from november_payments anti join december_batch using (payment_id)
