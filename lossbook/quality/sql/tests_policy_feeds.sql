select *, if(violations = 0, 'PASS', 'ERROR') as status
from (values
    $unique(product_lines, product_line_code),
    $not_null(product_lines, product_line_code),
    $not_null(policies, policy_id),
    $unique(stg_product_lines, product_line_code),
    $not_null(stg_product_lines, product_line_code),
    $accepted(stg_product_lines, product_line_code, 'PAUTO|HOME|RENT|CPROP|GLIAB'),
    $accepted(stg_product_lines, line_of_business, 'Personal|Commercial'),
    ('stg_product_lines', 'target_loss_ratio', 'range',
        (select count(*) from stg_product_lines where target_loss_ratio not between 0 and 1.5)),
    $unique(stg_customers, customer_id),
    $not_null(stg_customers, customer_id),
    $accepted(stg_customers, customer_type, 'INDIVIDUAL|BUSINESS'),
    $not_null(stg_customers, state_code),
    ('stg_customers', 'state_code', 'expression',
        (select count(*) from stg_customers where length(state_code) != 2)),
    $unique(stg_policies, policy_id),
    $not_null(stg_policies, policy_id),
    $not_null(stg_policies, customer_id),
    $relationship(stg_policies, customer_id, stg_customers, customer_id),
    $not_null(stg_policies, product_line_code),
    $relationship(stg_policies, product_line_code, stg_product_lines, product_line_code),
    $not_null(stg_policies, effective_date),
    $not_null(stg_policies, expiration_date),
    ('stg_policies', 'expiration_date', 'expression',
        (select count(*) from stg_policies where expiration_date <= effective_date)),
    $not_null(stg_policies, bound_annual_premium),
    $non_negative(stg_policies, bound_annual_premium),
    $accepted(stg_policies, sales_channel, 'AGENT|DIRECT|BROKER'),
    $unique(stg_policy_changes, change_id),
    $not_null(stg_policy_changes, change_id),
    $relationship(stg_policy_changes, policy_id, stg_policies, policy_id),
    $accepted(stg_policy_changes, change_type, 'ENDORSEMENT|CANCELLATION')
) results(relation, subject, test, violations)
