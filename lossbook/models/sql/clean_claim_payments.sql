select
    $trim(payment_id) as payment_id,
    $trim(claim_id) as claim_id,
    $date(payment_date) as payment_date,
    $code(payment_type) as payment_type,
    $dollars(amount_cents) as payment_amount,
    _loaded_at
from claim_payments
