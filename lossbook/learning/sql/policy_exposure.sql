select policy_id,
    if(effective_date < date '2025-01-01', 'TRAIN', 'TEST') as split,
    count(*) / 365.25::double as exposure_years,
    (select count(*) from claims_enriched c where c.policy_id = days.policy_id) as claim_count
from (
    select policy_id, unnest(range(coverage_start_date, coverage_end_date, interval 1 day)) as day
    from stg_premiums
) days
join stg_policies using (policy_id)
left join cancellations using (policy_id)
where effective_date is not null and day <= $as_of and (day >= cancelled_on) is not true
group by policy_id, split
