-- A replaced row is never the one loaded last, so the cutoff can be read from all rows taken.
with taken_1 as (select *, 1 as run_number from $seen_on(fct_claim_payments, 2025-09-30)),
taken_2 as (
    select * from taken_1
    union all
    select *, 2 from $seen_on(fct_claim_payments, 2025-10-31)
    where _loaded_at > (select ifnull(max(_loaded_at), '-infinity') - interval 72 hour from taken_1)
),
taken_3 as (
    select * from taken_2
    union all
    select *, 3 from $seen_on(fct_claim_payments, 2025-11-30)
    where _loaded_at > (select ifnull(max(_loaded_at), '-infinity') - interval 72 hour from taken_2)
),
taken_4 as (
    select * from taken_3
    union all
    select *, 4 from fct_claim_payments
    where _loaded_at > (select ifnull(max(_loaded_at), '-infinity') - interval 72 hour from taken_3)
)
select distinct on (payment_id) * from taken_4 order by run_number desc
