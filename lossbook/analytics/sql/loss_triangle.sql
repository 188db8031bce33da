-- Values every claim afresh at every month-end.
with valued as (
    select *, last_day(accident_month + to_months(development_month)) as valuation_date
    from (
        select claim_id, product_line_code, reported_date, $month(loss_date) as accident_month,
            unnest(generate_series(0, date_diff('month', loss_date, $as_of)))::int
                as development_month
        from line_claims
    )
),
amounts as (
    select *,
        (
            select sum(payment_amount) from stg_claim_payments p
            where p.claim_id = v.claim_id and payment_date <= valuation_date
        ) as paid,
        (
            select max(case_reserve) from claim_reserve_history h
            where h.claim_id = v.claim_id and valid_from::date <= valuation_date
                and (valid_to is null or valid_to::date > valuation_date)
        ) as reserved
    from valued v
),
cells as (
    select product_line_code, accident_month, development_month, valuation_date,
        count(*) filter (reported_date <= valuation_date) as reported_count,
        $total(paid) as cumulative_paid,
        $total(reserved) as case_reserve
    from amounts
    group by all
)
select *,
    (cumulative_paid - lag(cumulative_paid, 1, 0) over cohort)::decimal(18, 2) as incremental_paid,
    (cumulative_paid + case_reserve)::decimal(18, 2) as cumulative_incurred
from cells
window cohort as (partition by product_line_code, accident_month order by development_month)
