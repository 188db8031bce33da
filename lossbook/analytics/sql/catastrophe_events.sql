with placed as (
    select state_code, cause_of_loss, loss_date, policy_id, incurred_loss
    from claims_enriched
    join stg_customers using (customer_id)
    where loss_date is not null and cause_of_loss != '' and state_code != ''
),
days as (
    select state_code, cause_of_loss, loss_date as day, count(*) as n from placed group by all
),
surges as (
    select *
    from days d
    where n >= 3 and 9 * n > (
        select count(*) from placed p
        where p.state_code = d.state_code and p.cause_of_loss = d.cause_of_loss
            and loss_date between day - 90 and day - 1
    )
),
edges as (
    select *,
        (day - lag(day) over peril <= 2) is not true as is_first,
        (lead(day) over peril - day <= 2) is not true as is_last
    from surges
    window peril as (partition by state_code, cause_of_loss order by day)
),
events as (
    select state_code, cause_of_loss, a.day as start_date, min(b.day) as end_date
    from edges a
    join edges b using (state_code, cause_of_loss)
    where a.is_first and b.is_last and b.day >= a.day
    group by all
)
select e.*, count(*) as claim_count, count(distinct policy_id) as policy_count,
    $total(incurred_loss) as incurred_loss
from events e
join placed p using (state_code, cause_of_loss)
where loss_date between start_date and end_date
group by all
