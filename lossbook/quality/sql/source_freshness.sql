select feed, max_loaded_at,
    floor((epoch_us(clock) - epoch_us(max_loaded_at)) / 1000000)::bigint as age_seconds,
    warn_after_days, error_after_days,
    case
        when max_loaded_at is null or max_loaded_at + to_days(error_after_days) < clock then 'ERROR'
        when max_loaded_at + to_days(warn_after_days) < clock then 'WARN'
        else 'PASS'
    end as status
from (
    select *, timestamp '2026-01-11 00:00:00' as clock
    from (values
        ('customers', (select max(_loaded_at) from customers), 2, 7),
        ('policies', (select max(_loaded_at) from policies), 2, 7),
        ('policy_changes', (select max(_loaded_at) from policy_changes), 2, 7),
        ('premiums', (select max(_loaded_at) from premiums), 2, 7),
        ('claims', (select max(_loaded_at) from claims), 1, 3),
        ('claim_payments', (select max(_loaded_at) from claim_payments), 1, 3)
    ) feeds(feed, max_loaded_at, warn_after_days, error_after_days)
)
