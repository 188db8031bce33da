with periods as (
    select policy_id, n::int as installment_number,
        (effective_date + to_months(n::int - 1))::date as coverage_start_date,
        (effective_date + to_months(n::int))::date as coverage_end_date
    from (select *, unnest(range(1, 13)) as n from stg_policies)
),
priced as (
    select p.*, (annual_premium * 100)::bigint as annual_cents,
        sign(annual_cents) * ((abs(annual_cents) + 6) // 12) as cents
    from periods p
    join policy_versions v
        on v.policy_id = p.policy_id and version_start_date <= coverage_start_date
    qualify event_number = max(event_number) over (partition by p.policy_id, installment_number)
)
select printf('%s-%02d', policy_id, installment_number) as premium_id,
    policy_id, installment_number, coverage_start_date, coverage_end_date,
    $dollars(cents) as written_premium
from priced
left join cancellations c using (policy_id)
where coverage_start_date <= $as_of and (cancelled_on is null or coverage_start_date < cancelled_on)
