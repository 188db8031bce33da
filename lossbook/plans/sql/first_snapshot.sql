select *,
    md5(policy_id || '|' || as_of_date) as version_id,
    state_updated_at as valid_from,
    null::timestamp as valid_to
from policy_state_as_of
