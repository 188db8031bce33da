select product_line_code, calendar_month,
    rolling_12m_earned_premium, rolling_12m_incurred_loss, rolling_12m_loss_ratio,
    case
        when rolling_12m_earned_premium < 25000 then 'NOT_CREDIBLE'
        when ifnull(rolling_12m_loss_ratio, 0) between 0 and 3 then 'PASS'
        else 'FAIL'
    end as verdict
from loss_ratio_monthly
