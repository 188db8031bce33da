select distinct on (customer_id) *
from clean_customers
order by _loaded_at desc, first_name desc, last_name desc, email desc, state_code desc,
    date_of_birth desc, customer_since_date desc, customer_type desc
