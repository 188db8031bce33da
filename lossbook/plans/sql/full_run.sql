select *
from (values
    $summary(loss_ratio_monthly, earned_premium),
    $summary(claims_aging, incurred_loss),
    $summary(fct_claims, coverage_limit_at_loss),
    $summary(fct_premium_earned, earned_premium),
    $summary(fct_claim_payments, payment_amount),
    $summary(dim_policy, annual_premium),
    $summary(dim_customer, policy_count)
) summary(relation, row_count, control_total)
