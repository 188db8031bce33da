with months as (
    select product_line_code, $month(day) as expiration_month,
        count(*) as expiring_count, count(renewal_id) as renewed_count,
        $total(old_premium + 0 * new_premium) as prior_premium,
        $total(new_premium + 0 * old_premium) as renewal_premium
    from renewal_links semi join stg_product_lines using (product_line_code)
    where day <= $as_of
    group by all
)
select *, $ratio(renewed_count, expiring_count) as retention,
    $ratio(renewal_premium - prior_premium, prior_premium) as rate_change
from months
