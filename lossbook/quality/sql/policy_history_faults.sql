select later.policy_id, later.version_number, 'gap_or_overlap' as issue
from dim_policy later
asof join dim_policy earlier
    on later.policy_id = earlier.policy_id and later.version_number > earlier.version_number
where later.effective_from != earlier.effective_to
union all
select policy_id, null, 'current_version_count'
from dim_policy
group by policy_id
having count(*) filter (is_current) != 1
