select
    claim_id, claim_number, policy_id, customer_id, product_line_code,
    loss_date, reported_date, closed_date, claim_status, cause_of_loss,
    claim_status = 'OPEN' as is_open,
    case_reserve,
    coalesce(columns('^(payment_count|paid_indemnity|paid_expense|recoveries|net_paid)$'), 0),
    (case_reserve + ifnull(net_paid, 0))::decimal(18, 2) as incurred_loss,
    (reported_date - loss_date)::int as days_to_report,
    (ifnull(closed_date, $as_of) - reported_date)::int as days_open,
    effective_date <= loss_date and loss_date < expiration_date as is_loss_within_term,
    is_reported_date_corrected, is_reserve_corrected
from stg_claims c
join stg_policies p using (policy_id)
left join claim_payment_totals t using (claim_id)
where reported_date <= $as_of
