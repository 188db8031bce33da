select product_line_code, calendar_month,
    a.earned_premium as earned_then, b.earned_premium as earned_now,
    a.incurred_loss as incurred_then, b.incurred_loss as incurred_now,
    a.claim_count as claims_then, b.claim_count as claims_now,
    a.incurred_loss_ratio as ratio_then, b.incurred_loss_ratio as ratio_now,
    (incurred_now - incurred_then)::decimal(18, 2) as development
from $seen_on(loss_ratio_monthly, 2025-06-30) a
join loss_ratio_monthly b using (product_line_code, calendar_month)
