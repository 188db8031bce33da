select * from $swapping(premium_earned_monthly, cancellations, november_cancellations)
