select * exclude (
    loss_ratio_month_sk, product_line_name, line_of_business, rolling_12m_earned_premium,
    rolling_12m_incurred_loss, target_loss_ratio, rolling_12m_variance_to_target
)
from loss_ratio_monthly
qualify dense_rank() over (order by calendar_month desc) <= 3
