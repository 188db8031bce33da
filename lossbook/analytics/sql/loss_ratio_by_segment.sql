with facts as (
    select policy_id, earned_premium
    from fct_premium_earned where year(calendar_month) in (2024, 2025)
    union all by name
    select policy_id, incurred_loss, claim_id
    from claims_enriched where year(loss_date) in (2024, 2025)
),
labelled as (
    select facts.*,
        coalesce(columns('^(product_line_code|sales_channel|state_code|age_band)$'), '(unknown)')
    from facts
    join stg_policies using (policy_id)
    left join dim_customer using (customer_id)
),
subtotals as (
    select product_line_code, sales_channel, state_code, age_band,
        count(distinct policy_id) as policy_count, $total(earned_premium) as earned_premium,
        $total(incurred_loss) as incurred_loss, count(claim_id) as claim_count
    from labelled
    group by cube (product_line_code, sales_channel, state_code, age_band)
    having count(*) > 0
)
select coalesce(columns('^(product_line_code|sales_channel|state_code|age_band)$'), '(all)'),
    policy_count, earned_premium, incurred_loss, claim_count,
    $ratio(incurred_loss, earned_premium) as loss_ratio
from subtotals
