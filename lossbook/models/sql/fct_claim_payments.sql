select
    md5(payment_id) as payment_sk,
    payment_id, claim_id, policy_id, product_line_code, payment_date,
    $month(payment_date) as payment_month,
    payment_type, payment_amount,
    payment_type = 'RECOVERY' as is_recovery,
    _loaded_at
from stg_claim_payments p
join claims_enriched c using (claim_id)
