select *, case
        when violations = 0 then 'PASS'
        when relation = 'stg_claims' and test = 'relationship' then 'WARN'
        else 'ERROR'
    end as status
from (values
    $unique(stg_premiums, premium_id),
    $not_null(stg_premiums, premium_id),
    $relationship(stg_premiums, policy_id, stg_policies, policy_id),
    $not_null(stg_premiums, written_premium),
    $non_negative(stg_premiums, written_premium),
    ('stg_premiums', 'coverage_end_date', 'expression',
        (select count(*) from stg_premiums where coverage_end_date <= coverage_start_date)),
    $unique(stg_claims, claim_id),
    $not_null(stg_claims, claim_id),
    $relationship(stg_claims, policy_id, stg_policies, policy_id),
    $not_null(stg_claims, loss_date),
    $not_null(stg_claims, reported_date),
    ('stg_claims', 'reported_date', 'expression',
        (select count(*) from stg_claims where reported_date < loss_date)),
    $accepted(stg_claims, claim_status, 'OPEN|CLOSED'),
    $not_null(stg_claims, case_reserve),
    $non_negative(stg_claims, case_reserve),
    $unique(stg_claim_payments, payment_id),
    $not_null(stg_claim_payments, payment_id),
    $relationship(stg_claim_payments, claim_id, stg_claims, claim_id),
    $accepted(stg_claim_payments, payment_type, 'INDEMNITY|EXPENSE|RECOVERY'),
    ('stg_claim_payments', 'payment_amount', 'expression', (
        select count(*) from stg_claim_payments
        where payment_amount != 0 and (payment_type = 'RECOVERY') = (payment_amount > 0)))
) results(relation, subject, test, violations)
