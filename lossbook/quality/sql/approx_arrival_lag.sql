with events as (
    select 'policy_changes' as feed, change_effective_date as day, _loaded_at
    from clean_policy_changes
    union all select 'premiums', coverage_start_date, _loaded_at from clean_premiums
    union all select 'claim_payments', payment_date, _loaded_at from clean_claim_payments
)
select feed, $month(_loaded_at) as load_month,
    count(*) as row_count,
    count(*) filter (days_late > 3) as late_count,
    quantile_disc(days_late, 0.5) as p50,
    quantile_disc(days_late, 0.95) as p95,
    quantile_disc(days_late, 0.99) as p99,
    max(days_late) as max_lag
from (select *, (_loaded_at::date - day)::int as days_late from events where day is not null)
group by all
