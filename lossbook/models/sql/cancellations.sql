select policy_id, min(change_effective_date) as cancelled_on
from stg_policy_changes
where change_type = 'CANCELLATION' and change_effective_date is not null
group by policy_id
