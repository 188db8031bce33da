select distinct on (payment_id) *
from clean_claim_payments
order by _loaded_at desc, claim_id desc, payment_date desc, payment_type desc, payment_amount desc
