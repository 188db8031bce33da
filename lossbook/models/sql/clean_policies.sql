select
    $trim(policy_id) as policy_id,
    $trim(policy_number) as policy_number,
    $trim(customer_id) as customer_id,
    $code(product_line_code) as product_line_code,
    $date(effective_date) as effective_date,
    $date(expiration_date) as expiration_date,
    $dollars(annual_premium_cents) as bound_annual_premium,
    $dollars(coverage_limit_cents) as bound_coverage_limit,
    $dollars(deductible_cents) as bound_deductible,
    $code(policy_status) as bound_status,
    $code(sales_channel) as sales_channel,
    _loaded_at
from policies
