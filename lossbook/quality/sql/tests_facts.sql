select *, if(violations = 0, 'PASS', 'ERROR') as status
from (values
    $unique(fct_claims, claim_sk),
    $not_null(fct_claims, claim_sk),
    $unique(fct_claims, claim_id),
    $not_null(fct_claims, claim_id),
    $not_null(fct_claims, policy_version_sk),
    $relationship(fct_claims, policy_version_sk, dim_policy, policy_version_sk),
    $relationship(fct_claims, customer_sk, dim_customer, customer_sk),
    $relationship(fct_claims, loss_date_key, dim_date, date_key),
    $accepted(fct_claims, claim_status, 'OPEN|CLOSED'),
    $not_null(fct_claims, case_reserve),
    $non_negative(fct_claims, case_reserve),
    $not_null(fct_claims, incurred_loss),
    ('fct_claims', 'closed_date', 'expression', (
        select count(*) from fct_claims
        where (claim_status != 'OPEN' or closed_date is not null)
            and (claim_status != 'CLOSED' or closed_date < reported_date))),
    $unique(fct_claim_payments, payment_sk),
    $not_null(fct_claim_payments, payment_sk),
    $unique(fct_claim_payments, payment_id),
    $not_null(fct_claim_payments, payment_id),
    $relationship(fct_claim_payments, claim_id, fct_claims, claim_id),
    $accepted(fct_claim_payments, payment_type, 'INDEMNITY|EXPENSE|RECOVERY'),
    $not_null(fct_claim_payments, payment_amount),
    ('fct_premium_earned', 'policy_id+calendar_month', 'combination', (
        select count(*) from (
            select policy_id, calendar_month
            from fct_premium_earned group by all having count(*) > 1))),
    $unique(fct_premium_earned, premium_month_sk),
    $not_null(fct_premium_earned, premium_month_sk),
    $relationship(fct_premium_earned, customer_sk, dim_customer, customer_sk),
    $relationship(fct_premium_earned, calendar_month, dim_date, date_day),
    $not_null(fct_premium_earned, written_premium),
    $non_negative(fct_premium_earned, written_premium),
    $not_null(fct_premium_earned, earned_premium),
    $non_negative(fct_premium_earned, earned_premium)
) results(relation, subject, test, violations)
