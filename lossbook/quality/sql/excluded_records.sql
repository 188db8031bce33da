select 'policy_changes' as feed, change_id as record_id, policy_id as parent_id,
    'NO_POLICY' as reason, new_annual_premium as amount
from stg_policy_changes anti join stg_policies using (policy_id)
union all
select 'premiums', premium_id, policy_id, 'NO_POLICY', written_premium
from stg_premiums anti join stg_policies using (policy_id)
union all
select 'claims', claim_id, policy_id,
    case
        when not exists (from stg_policies p where p.policy_id = c.policy_id) then 'NO_POLICY'
        when reported_date is null then 'NO_REPORT_DATE'
        else 'NOT_YET_REPORTED'
    end,
    case_reserve
from stg_claims c anti join claims_enriched using (claim_id)
union all
select 'claim_payments', payment_id, claim_id,
    if(claim_id in (select claim_id from stg_claims), 'CLAIM_EXCLUDED', 'NO_CLAIM'), payment_amount
from stg_claim_payments anti join fct_claim_payments using (payment_id)
