select *, if(violations = 0, 'PASS', 'ERROR') as status
from (values
    $unique(dim_date, date_key),
    $not_null(dim_date, date_key),
    $unique(dim_date, date_day),
    $not_null(dim_date, date_day),
    ('dim_date', 'iso_day_of_week', 'range',
        (select count(*) from dim_date where iso_day_of_week not between 1 and 7)),
    $unique(dim_customer, customer_sk),
    $not_null(dim_customer, customer_sk),
    $unique(dim_customer, customer_id),
    $not_null(dim_customer, customer_id),
    $accepted(dim_customer, age_band, 'N/A (business)|18-29|30-44|45-59|60+'),
    $non_negative(dim_customer, policy_count),
    ('dim_policy', 'policy_id+version_number', 'combination', (
        select count(*) from (
            select policy_id, version_number from dim_policy group by all having count(*) > 1))),
    $unique(dim_policy, policy_version_sk),
    $not_null(dim_policy, policy_version_sk),
    $not_null(dim_policy, policy_id),
    $relationship(dim_policy, customer_sk, dim_customer, customer_sk),
    $accepted(dim_policy, policy_status, 'ACTIVE|CANCELLED|EXPIRED'),
    $not_null(dim_policy, annual_premium),
    $non_negative(dim_policy, annual_premium),
    $not_null(dim_policy, effective_from),
    ('dim_policy', 'effective_to', 'expression',
        (select count(*) from dim_policy where effective_to <= effective_from)),
    $not_null(dim_policy, is_current)
) results(relation, subject, test, violations)
