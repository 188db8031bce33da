select * from (values
    $summary(product_lines, null::int),
    $summary(customers, null::int),
    $summary(policies, null::int),
    $summary(policy_changes, null::int),
    $summary(premiums, null::int),
    $summary(claims, null::int),
    $summary(claim_payments, null::int)
) summary(relation, row_count, control_total)
