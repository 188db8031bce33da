select *,
    (fact_total - source_total)::decimal(18, 2) as difference,
    if(abs(difference) <= 0.01, 'PASS', 'FAIL') as verdict
from (
    select
        (select $total(written_premium) from fct_premium_earned) as fact_total,
        (select $total(written_premium) from stg_premiums semi join stg_policies using (policy_id))
            as source_total,
        (select $total(written_premium) from stg_premiums anti join stg_policies using (policy_id))
            as excluded_total
)
