-- Every policy at every month-end of the reporting period, and at the one before it.
with month_ends as (
    select last_day(calendar_month) as as_of_date from report_months
    union
    select calendar_month - 1 from report_months
)
select
    policy_id, policy_number, customer_id, product_line_code, sales_channel,
    effective_date, expiration_date,
    min(cancellation_date) over one_look as cancellation_date,
    annual_premium, coverage_limit, deductible,
    case
        when is_cancelled then 'CANCELLED'
        when expiration_date <= as_of_date then 'EXPIRED'
        else 'ACTIVE'
    end as policy_status,
    if(policy_status = 'EXPIRED', expiration_date, version_start_date)::timestamp
        as state_updated_at,
    as_of_date
from policy_versions
join month_ends on version_start_date <= as_of_date
window one_look as (partition by policy_id, as_of_date)
qualify event_number = max(event_number) over one_look
