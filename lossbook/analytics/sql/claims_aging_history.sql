with month_ends as (select last_day(calendar_month) as as_of_date from report_months),
inventory as (
    select as_of_date, product_line_code, case_reserve,
        (ifnull(closed_date, as_of_date) - reported_date)::int as age
    from claim_loads h
    join month_ends
        on h._loaded_at::date <= as_of_date and (replaced_at::date <= as_of_date) is not true
    join stg_policies p using (policy_id)
    where claim_status = 'OPEN' and reported_date <= as_of_date
)
select g.as_of_date, g.product_line_code, bucket_order, aging_bucket,
    count(age) as open_claim_count, $total(case_reserve) as case_reserve, max(age) as max_days_open
from (select *, unnest((select list(as_of_date) from month_ends)) as as_of_date from line_buckets) g
left join inventory i
    on i.as_of_date = g.as_of_date and i.product_line_code = g.product_line_code
    and age between youngest and oldest
group by all
