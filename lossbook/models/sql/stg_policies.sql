select distinct on (policy_id) *
from clean_policies
order by _loaded_at desc, policy_number desc, customer_id desc, product_line_code desc,
    effective_date desc, expiration_date desc, bound_annual_premium desc,
    bound_coverage_limit desc, bound_deductible desc, bound_status desc, sales_channel desc
