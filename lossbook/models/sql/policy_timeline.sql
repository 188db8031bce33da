with day_ends as (
    select *,
        min(cancellation_date) over (partition by policy_id order by event_number) as cancelled_on
    from policy_versions
    where version_start_date is not null
    qualify event_number = max(event_number) over (partition by policy_id, version_start_date)
)
select * exclude (policy_event_sk, event_type, event_order, is_cancelled, cancelled_on)
        replace (cancelled_on as cancellation_date),
    lead(version_start_date, 1, date '9999-12-31')
        over (partition by policy_id order by event_number) as version_end_date
from day_ends
