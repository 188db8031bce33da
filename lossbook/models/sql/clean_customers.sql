select
    $trim(customer_id) as customer_id,
    nullif($trim(first_name), '') as first_name,
    $trim(last_name) as last_name,
    lower($trim(email)) as email,
    $code(state_code) as state_code,
    $date(date_of_birth) as date_of_birth,
    $date(customer_since) as customer_since_date,
    $code(customer_type) as customer_type,
    _loaded_at
from customers
