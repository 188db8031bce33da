with durations as (
    select product_line_code,
        (claim_status = 'CLOSED' and closed_date <= $as_of) is true as is_settled,
        (if(is_settled, closed_date, $as_of) - reported_date)::int as duration_days
    from line_claims
    where claim_status is distinct from 'CLOSED' or closed_date >= reported_date
),
steps as (
    select product_line_code, duration_days,
        (sum(count(*)) over (partition by product_line_code order by duration_days desc))::bigint
            as at_risk,
        count(*) filter (is_settled) as settled_count,
        count(*) filter (not is_settled) as censored_count
    from durations
    group by product_line_code, duration_days
)
select *,
    product((at_risk - settled_count) / at_risk)
        over (partition by product_line_code order by duration_days) as share_open
from steps
