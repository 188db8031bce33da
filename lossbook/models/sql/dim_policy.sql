select
    md5(policy_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S')) as policy_version_sk,
    policy_id, policy_number,
    (row_number() over (partition by policy_id order by valid_from, as_of_date))::int
        as version_number,
    md5($text(customer_id)) as customer_sk,
    customer_id, product_line_code, product_line_name, line_of_business, sales_channel,
    effective_date, expiration_date, cancellation_date, policy_status,
    annual_premium, coverage_limit, deductible, valid_from, valid_to,
    if(version_number = 1, effective_date, valid_from::date) as effective_from,
    ifnull(valid_to::date, date '9999-12-31') as effective_to,
    valid_to is null as is_current
from policy_snapshot s
left join stg_product_lines l using (product_line_code)
