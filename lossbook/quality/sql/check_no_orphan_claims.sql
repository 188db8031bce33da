select *
from (
    select claim_id, policy_id, policy_version_sk,
        not exists (from dim_policy v where v.policy_version_sk = f.policy_version_sk)
            as missing_version,
        not exists (from dim_customer c where c.customer_sk = f.customer_sk) as missing_customer,
        exists (
            from dim_policy v
            where v.policy_version_sk = f.policy_version_sk and v.policy_id != f.policy_id
        ) as wrong_policy
    from fct_claims f
)
where missing_version or missing_customer or wrong_policy
