select policy_id, min(cancellation_date) as cancelled_on
from $seen_on(policy_versions, 2025-11-30)
group by policy_id
