select
    claim_id,
    count(*) as payment_count,
    sum(if(payment_type = 'INDEMNITY', payment_amount, 0))::decimal(18, 2) as paid_indemnity,
    sum(if(payment_type = 'EXPENSE', payment_amount, 0))::decimal(18, 2) as paid_expense,
    sum(if(payment_type = 'RECOVERY', payment_amount, 0))::decimal(18, 2) as recoveries,
    sum(payment_amount)::decimal(18, 2) as net_paid,
    min(payment_date) as first_payment_date,
    max(payment_date) as last_payment_date
from stg_claim_payments
where payment_date <= $as_of
group by all
