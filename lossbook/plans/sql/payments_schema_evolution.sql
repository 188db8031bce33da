with first_run as (
    select md5(payment_id) as payment_sk, p.*, policy_id, product_line_code,
        $month(payment_date) as payment_month, payment_type = 'RECOVERY' as is_recovery
    from $seen_on(stg_claim_payments, 2025-06-30) p
    join claims_enriched c using (claim_id)
),
second_run as (
    select f.*, cause_of_loss
    from fct_claim_payments f
    join claims_enriched c using (claim_id)
    where _loaded_at
        > (select ifnull(max(_loaded_at), '-infinity') - interval 72 hour from first_run)
)
select * from second_run
union all by name
select * from first_run anti join second_run using (payment_id)
