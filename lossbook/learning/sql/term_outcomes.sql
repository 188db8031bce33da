select policy_id,
    case
        when expiration_date < date '2025-07-01' then 'TRAIN'
        when expiration_date <= $as_of then 'TEST'
        else 'SCORE'
    end as split,
    if(split = 'SCORE', null, (cancelled_on < expiration_date) is true) as was_cancelled
from stg_policies
left join cancellations using (policy_id)
where effective_date < expiration_date
