-- Counts the earned days one by one.
with billed as (
    select i.*, product_line_code, cancelled_on,
        coverage_end_date - coverage_start_date as days
    from stg_premiums i
    join stg_policies p using (policy_id)
    left join cancellations c using (policy_id)
),
covered_days as (
    select *, coverage_start_date + unnest(range(days))::int as day from billed where days > 0
),
months as (
    select premium_id, policy_id, product_line_code, $month(day) as calendar_month,
        written_premium, days,
        bool_or(day = coverage_start_date) as is_first,
        count(*) filter (day <= $as_of and (cancelled_on is null or day < cancelled_on)) as earning
    from covered_days
    group by all
),
running as (
    select *,
        (written_premium * 100::decimal(20, 0))::hugeint as written_cents,
        sign(written_premium) * (
            (2 * abs(written_cents) * sum(earning) over to_date + days) // (2 * days)
        ) as cents
    from months
    window to_date as (partition by premium_id order by calendar_month)
),
pieces as (
    select *,
        cents - lag(cents, 1, 0) over (partition by premium_id order by calendar_month) as piece
    from running
)
select premium_id, policy_id, product_line_code, calendar_month,
    if(is_first, written_premium, 0) as written_premium, $dollars(piece) as earned_premium
from pieces
union all
select premium_id, policy_id, product_line_code, $month(coverage_start_date), written_premium, null
from billed
where days is null or days <= 0
