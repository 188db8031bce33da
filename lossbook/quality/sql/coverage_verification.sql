select claim_id, c.policy_id, loss_date, event_number, coverage_limit, deductible, paid_indemnity,
    case
        when loss_date is null then 'NO_LOSS_DATE'
        when is_loss_within_term is not true then 'OUTSIDE_TERM'
        when is_cancelled then 'CANCELLED'
        when paid_indemnity > coverage_limit then 'OVER_LIMIT'
        else 'COVERED'
    end as finding,
    (coverage_limit is distinct from coverage_limit_at_loss)
        or (deductible is distinct from deductible_at_loss) as differs_from_snapshot
from fct_claims c
left join policy_versions v on v.policy_id = c.policy_id and version_start_date <= loss_date
qualify row_number() over (partition by claim_id order by event_number desc) = 1
