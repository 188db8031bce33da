with openings as (
    select *
    from claim_loads
    qualify (claim_status, case_reserve) is distinct from
        lag((claim_status, case_reserve)) over (partition by claim_id order by _loaded_at)
)
select claim_id,
    (row_number() over in_order)::int as version_number,
    claim_status, case_reserve,
    (ifnull(case_reserve, 0) - ifnull(lag(case_reserve) over in_order, 0))::decimal(18, 2)
        as reserve_change,
    (claim_status = 'OPEN' and lag(claim_status) over in_order = 'CLOSED') is true as is_reopened,
    _loaded_at as valid_from,
    lead(_loaded_at) over in_order as valid_to
from openings
window in_order as (partition by claim_id order by _loaded_at)
