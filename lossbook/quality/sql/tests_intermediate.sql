select *, if(violations = 0, 'PASS', 'ERROR') as status
from (values
    ('policy_versions', 'policy_id+version_start_date+event_order', 'combination', (
        select count(*) from (
            select policy_id, version_start_date, event_order
            from policy_versions group by all having count(*) > 1))),
    $unique(policy_versions, policy_event_sk),
    $not_null(policy_versions, policy_event_sk),
    $not_null(policy_versions, annual_premium),
    $non_negative(policy_versions, annual_premium),
    $accepted(policy_versions, event_type, 'BIND|ENDORSEMENT|CANCELLATION'),
    $unique(policy_state_as_of, policy_id),
    $not_null(policy_state_as_of, policy_id),
    $accepted(policy_state_as_of, policy_status, 'ACTIVE|CANCELLED|EXPIRED'),
    $not_null(policy_state_as_of, state_updated_at),
    $not_null(policy_history_replay, policy_id),
    $unique(policy_history_replay, version_id),
    $not_null(policy_history_replay, version_id),
    ('premium_earned_monthly', 'premium_id+calendar_month', 'combination', (
        select count(*) from (
            select premium_id, calendar_month
            from premium_earned_monthly group by all having count(*) > 1))),
    $not_null(premium_earned_monthly, earned_premium),
    $non_negative(premium_earned_monthly, earned_premium),
    $unique(claim_payment_totals, claim_id),
    $not_null(claim_payment_totals, claim_id),
    $unique(claims_enriched, claim_id),
    $not_null(claims_enriched, claim_id),
    $not_null(claims_enriched, incurred_loss)
) results(relation, subject, test, violations)
