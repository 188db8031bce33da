with loads as (
    select 'premiums' as feed, _loaded_at::date as load_date,
        $dollars(written_premium_cents) as amount
    from premiums
    union all
    select 'claim_payments', _loaded_at::date, $dollars(amount_cents) from claim_payments
),
calendar as (
    select feed,
        unnest(generate_series(min(load_date), max(load_date), interval 1 day))::date as load_date
    from loads
    group by feed
),
days as (
    select feed, load_date, count(loads.feed) as row_count, $total(amount) as total_amount
    from calendar
    left join loads using (feed, load_date)
    group by all
),
judged as (
    select *,
        if(count(*) over earlier = 28, median(row_count) over earlier, null)::decimal(18, 2)
            as baseline,
        if(count(*) over earlier = 28, mad(row_count::double) over earlier, null)::decimal(18, 2)
            as spread
    from days
    window earlier as (
        partition by feed order by load_date rows between 28 preceding and 1 preceding
    )
)
select *,
    case
        when baseline is null then 'NO_BASELINE'
        when abs(row_count - baseline) <= 5 * greatest(spread, 1) then 'NORMAL'
        when row_count > baseline then 'SPIKE'
        else 'DROP'
    end as verdict
from judged
