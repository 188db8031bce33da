select customer_id, ifnull(tenure_years, 0) as tenure_years,
    policy_count, earned_premium, claim_count
from dim_customer
join customer_profitability using (customer_id, policy_count)
where policy_count > 0
