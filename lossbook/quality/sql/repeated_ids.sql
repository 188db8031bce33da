with sends as (
    select 'customers' as feed, customer_id as record_id, _loaded_at, to_json(r) as whole_row
    from clean_customers r
    union all select 'policies', policy_id, _loaded_at, to_json(r) from clean_policies r
    union all select 'policy_changes', change_id, _loaded_at, to_json(r) from clean_policy_changes r
    union all select 'premiums', premium_id, _loaded_at, to_json(r) from clean_premiums r
    union all select 'claims', claim_id, _loaded_at, to_json(r) from clean_claims r
    union all
    select 'claim_payments', payment_id, _loaded_at, to_json(r) from clean_claim_payments r
),
compared as (
    select *, json_merge_patch(whole_row, '{"_loaded_at": null}') as content,
        _loaded_at = max(_loaded_at) over (partition by feed, record_id) as is_latest
    from sends
)
select feed, record_id,
    count(*) as row_count,
    count(distinct _loaded_at) as load_count,
    count(distinct content) as content_count,
    min(_loaded_at) as first_loaded_at,
    max(_loaded_at) as last_loaded_at,
    case
        when count(distinct content) filter (is_latest) > 1 then 'CONFLICT'
        when content_count > 1 then 'CORRECTED'
        when load_count > 1 then 'RESENT'
        else 'COPIED'
    end as kind
from compared
group by feed, record_id
having count(*) > 1
