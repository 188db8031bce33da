select
    md5(customer_id) as customer_sk,
    customer_id,
    customer_type,
    if(customer_type = 'BUSINESS', last_name, first_name || ' ' || last_name) as customer_name,
    email, state_code, date_of_birth,
    floor(($as_of - date_of_birth) / 365.25)::int as age_years,
    case
        when customer_type = 'BUSINESS' then 'N/A (business)'
        when age_years < 30 then '18-29'
        when age_years < 45 then '30-44'
        when age_years < 60 then '45-59'
        else '60+'
    end as age_band,
    customer_since_date,
    floor(($as_of - customer_since_date) / 365.25)::int as tenure_years,
    count(policy_id) as policy_count,
    count(distinct product_line_code) as product_line_count,
    min(effective_date) as first_policy_effective_date
from stg_customers c
left join stg_policies p using (customer_id)
group by all
