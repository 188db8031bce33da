select policy_id, calendar_month, columns('^cumulative_')
from fct_premium_earned
where cumulative_earned_premium - cumulative_written_premium >= 0.02
