select payment_id, claim_id, payment_type, payment_amount, payment_date,
    lag(payment_id) over series as previous_payment_id,
    (payment_date - lag(payment_date) over series)::int as days_apart
from stg_claim_payments
where payment_amount > 0
    and claim_id is not null and payment_date is not null and payment_type is not null
window series as (
    partition by claim_id, payment_type, payment_amount order by payment_date, payment_id
)
qualify days_apart <= 7
