with recursive pairs as (
    select a.customer_id as one, b.customer_id as other
    from stg_customers a
    join stg_customers b using (email)
    where email != '' and email not like '%.invalid'
    union
    select a.customer_id, b.customer_id
    from stg_customers a
    join stg_customers b
        on lower(a.first_name) = lower(b.first_name) and lower(a.last_name) = lower(b.last_name)
        and a.date_of_birth = b.date_of_birth
    where a.last_name != ''
),
reachable as (
    select customer_id, customer_id as reached from stg_customers
    union
    select customer_id, other from reachable join pairs on one = reached
)
select customer_id, min(reached) as cluster_id, count(*) as cluster_size from reachable group by all
