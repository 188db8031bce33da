select
    md5(claim_id) as claim_sk,
    claim_id, claim_number, c.policy_id, policy_version_sk,
    md5($text(c.customer_id)) as customer_sk,
    c.product_line_code,
    strftime(loss_date, '%Y%m%d')::int as loss_date_key,
    loss_date,
    $month(loss_date) as accident_month,
    reported_date, closed_date, claim_status, is_open, cause_of_loss, case_reserve,
    payment_count, paid_indemnity, paid_expense, recoveries, net_paid, incurred_loss,
    coverage_limit as coverage_limit_at_loss,
    deductible as deductible_at_loss,
    days_to_report, days_open, is_loss_within_term, is_reported_date_corrected, is_reserve_corrected
from claims_enriched c
left join dim_policy v
    on v.policy_id = c.policy_id and loss_date between effective_from and effective_to - 1
