with billed as (
    select * from stg_premiums semi join stg_policies using (policy_id)
    where coverage_start_date is null or coverage_start_date <= $as_of
)
select policy_id,
    count(s.premium_id) as scheduled_count,
    count(b.premium_id) as billed_count,
    count(*) - billed_count as missing_count,
    count(*) - scheduled_count as unexpected_count,
    count(*) filter (
        s.premium_id = b.premium_id and (
            s.coverage_start_date is distinct from b.coverage_start_date
            or s.coverage_end_date is distinct from b.coverage_end_date
            or s.written_premium is distinct from b.written_premium
        )
    ) as mismatched_count,
    $total(s.written_premium) as scheduled_premium,
    $total(b.written_premium) as billed_premium,
    (billed_premium - scheduled_premium)::decimal(18, 2) as difference
from installment_schedule s
full join billed b using (policy_id, premium_id)
group by policy_id
having greatest(missing_count, unexpected_count, mismatched_count) > 0
