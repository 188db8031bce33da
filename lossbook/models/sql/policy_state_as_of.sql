select
    policy_id, policy_number, customer_id, product_line_code, sales_channel,
    effective_date, expiration_date,
    min(cancellation_date) over (partition by policy_id) as cancellation_date,
    annual_premium, coverage_limit, deductible,
    case
        when is_cancelled then 'CANCELLED'
        when expiration_date <= $as_of then 'EXPIRED'
        else 'ACTIVE'
    end as policy_status,
    if(policy_status = 'EXPIRED', expiration_date, version_start_date)::timestamp
        as state_updated_at,
    $as_of as as_of_date
from policy_versions
where version_start_date <= $as_of
qualify event_number = max(event_number) over (partition by policy_id)
