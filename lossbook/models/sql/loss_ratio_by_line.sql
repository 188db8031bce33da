with whole_period as (
    select product_line_code,
        $total(written_premium) as written_premium, $total(earned_premium) as earned_premium,
        $total(paid_loss) as paid_loss, $total(incurred_loss) as incurred_loss,
        sum(claim_count)::bigint as claim_count, max(calendar_month) as calendar_month
    from loss_ratio_monthly
    group by all
)
select product_line_code, product_line_name, w.* exclude (product_line_code, calendar_month),
    $ratio(w.incurred_loss, w.earned_premium) as incurred_loss_ratio,
    rolling_12m_loss_ratio, target_loss_ratio, rolling_12m_variance_to_target
from whole_period w
join loss_ratio_monthly m using (product_line_code, calendar_month)
