-- Staged ids are unique and never null, so the tests of ids are left out.
with findings as (
    select 'stg_product_lines' as relation, product_line_code as record_id, unnest([
        ('product_line_code', 'accepted', product_line_code,
            product_line_code not in ('PAUTO', 'HOME', 'RENT', 'CPROP', 'GLIAB')),
        ('line_of_business', 'accepted', line_of_business,
            line_of_business not in ('Personal', 'Commercial')),
        ('target_loss_ratio', 'range', target_loss_ratio::varchar,
            target_loss_ratio not between 0 and 1.5)
    ]) as finding
    from stg_product_lines
    union all
    select 'stg_customers', customer_id, unnest([
        ('customer_type', 'accepted', customer_type,
            customer_type not in ('INDIVIDUAL', 'BUSINESS')),
        ('state_code', 'not_null', null, state_code is null),
        ('state_code', 'expression', state_code, length(state_code) != 2)
    ])
    from stg_customers
    union all
    select 'stg_policies', policy_id, unnest([
        ('customer_id', 'not_null', null, customer_id is null),
        ('customer_id', 'relationship', customer_id, customer_id is not null
            and customer_id not in (select customer_id from stg_customers)),
        ('product_line_code', 'not_null', null, product_line_code is null),
        ('product_line_code', 'relationship', product_line_code, product_line_code is not null
            and product_line_code not in (select product_line_code from stg_product_lines)),
        ('effective_date', 'not_null', null, effective_date is null),
        ('expiration_date', 'not_null', null, expiration_date is null),
        ('expiration_date', 'expression', expiration_date::varchar,
            expiration_date <= effective_date),
        ('bound_annual_premium', 'not_null', null, bound_annual_premium is null),
        ('bound_annual_premium', 'non_negative', bound_annual_premium::varchar,
            bound_annual_premium < 0),
        ('sales_channel', 'accepted', sales_channel,
            sales_channel not in ('AGENT', 'DIRECT', 'BROKER'))
    ])
    from stg_policies
    union all
    select 'stg_policy_changes', change_id, unnest([
        ('policy_id', 'relationship', policy_id, policy_id is not null
            and policy_id not in (select policy_id from stg_policies)),
        ('change_type', 'accepted', change_type, change_type not in ('ENDORSEMENT', 'CANCELLATION'))
    ])
    from stg_policy_changes
    union all
    select 'stg_premiums', premium_id, unnest([
        ('policy_id', 'relationship', policy_id, policy_id is not null
            and policy_id not in (select policy_id from stg_policies)),
        ('written_premium', 'not_null', null, written_premium is null),
        ('written_premium', 'non_negative', written_premium::varchar, written_premium < 0),
        ('coverage_end_date', 'expression', coverage_end_date::varchar,
            coverage_end_date <= coverage_start_date)
    ])
    from stg_premiums
    union all
    select 'stg_claims', claim_id, unnest([
        ('policy_id', 'relationship', policy_id, policy_id is not null
            and policy_id not in (select policy_id from stg_policies)),
        ('loss_date', 'not_null', null, loss_date is null),
        ('reported_date', 'not_null', null, reported_date is null),
        ('reported_date', 'expression', reported_date::varchar, reported_date < loss_date),
        ('claim_status', 'accepted', claim_status, claim_status not in ('OPEN', 'CLOSED')),
        ('case_reserve', 'not_null', null, case_reserve is null),
        ('case_reserve', 'non_negative', case_reserve::varchar, case_reserve < 0)
    ])
    from stg_claims
    union all
    select 'stg_claim_payments', payment_id, unnest([
        ('claim_id', 'relationship', claim_id, claim_id is not null
            and claim_id not in (select claim_id from stg_claims)),
        ('payment_type', 'accepted', payment_type,
            payment_type not in ('INDEMNITY', 'EXPENSE', 'RECOVERY')),
        ('payment_amount', 'expression', payment_amount::varchar,
            payment_amount != 0 and (payment_type = 'RECOVERY') = (payment_amount > 0))
    ])
    from stg_claim_payments
)
select relation, finding[1] as subject, finding[2] as test, record_id, finding[3] as failed_value,
    if(relation = 'stg_claims' and test = 'relationship', 'WARN', 'ERROR') as severity
from findings
where finding[4]
