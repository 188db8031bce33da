with linkable as (
    select * from stg_policies
    where customer_id is not null and product_line_code is not null
        and effective_date < expiration_date
),
expiring as (
    select *, expiration_date as day,
        rank() over (partition by customer_id, product_line_code, day order by policy_id) as place
    from linkable anti join cancellations using (policy_id)
),
starting as (
    select *, effective_date as day,
        rank() over (partition by customer_id, product_line_code, day order by policy_id) as place
    from linkable
)
select product_line_code, day, e.policy_id as expiring_id, s.policy_id as renewal_id,
    e.bound_annual_premium as old_premium, s.bound_annual_premium as new_premium
from expiring e
left join starting s using (customer_id, product_line_code, day, place)
