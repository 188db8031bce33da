with projected as (
    select t.product_line_code, accident_month, development_month,
        cumulative_paid as paid_to_date, cumulative_incurred as incurred_to_date,
        ifnull(product(paid_link order by age desc), 1) as paid_factor,
        ifnull(product(incurred_link order by age desc), 1) as incurred_factor
    from loss_triangle t
    left join link_ratios l
        on l.product_line_code = t.product_line_code and age >= development_month
    where valuation_date = last_day($as_of)
    group by all
)
select *,
    paid_to_date * paid_factor as paid_ultimate,
    incurred_to_date * incurred_factor as incurred_ultimate,
    (incurred_ultimate - incurred_to_date)::decimal(18, 2) as ibnr
from projected
