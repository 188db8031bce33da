with pieces as (
    select product_line_code, calendar_month as booked_in, cancelled_on,
        written_premium as written, earned_premium as earned, written - earned as unearned
    from premium_earned_monthly
    left join cancellations using (policy_id)
    where earned_premium is not null
),
balances as (
    select product_line_code, calendar_month,
        sum(unearned) filter (booked_in < calendar_month) as opening_unearned,
        sum(written) filter (booked_in = calendar_month) as written_premium,
        sum(earned) filter (booked_in = calendar_month) as earned_premium,
        sum(unearned) filter (booked_in <= calendar_month) as closing_unearned,
        sum(unearned) filter (booked_in <= calendar_month and is_cancelled) as cancelled_unearned,
        sum(unearned) filter (booked_in <= calendar_month and not is_cancelled) as active_unearned
    from (
        select *, (cancelled_on <= last_day(calendar_month)) is true as is_cancelled
        from line_months
        left join pieces using (product_line_code)
    )
    group by all
)
select product_line_code, calendar_month,
    coalesce(columns('.*_(unearned|premium)'), 0)::decimal(18, 2)
from balances
