with totals as (
    select customer_id, customer_type, policy_count,
        (select $total(earned_premium) from fct_premium_earned where customer_id = c.customer_id)
            as earned_premium,
        (select count(*) from claims_enriched where customer_id = c.customer_id) as claim_count,
        (select $total(incurred_loss) from claims_enriched where customer_id = c.customer_id)
            as incurred_loss
    from dim_customer c
)
select *,
    (earned_premium - incurred_loss)::decimal(18, 2) as margin,
    $ratio(incurred_loss, earned_premium) as loss_ratio,
    rank() over (order by margin desc) as margin_rank
from totals
