with raw_rows as (
    select 'customers' as feed, to_json(r) as content, customer_id as id,
        [date_of_birth, customer_since] as dates, [state_code, customer_type] as codes,
        false as is_orphan
    from customers r
    union all
    select 'policies', to_json(r), policy_id,
        [effective_date, expiration_date], [product_line_code, policy_status, sales_channel],
        $trim(customer_id) not in (select customer_id from stg_customers)
    from policies r
    union all
    select 'policy_changes', to_json(r), change_id, [change_effective_date], [change_type],
        $trim(policy_id) not in (select policy_id from stg_policies)
    from policy_changes r
    union all
    select 'premiums', to_json(r), premium_id, [coverage_start_date, coverage_end_date], [],
        $trim(policy_id) not in (select policy_id from stg_policies)
    from premiums r
    union all
    select 'claims', to_json(r), claim_id,
        [loss_date, reported_date, closed_date], [claim_status, cause_of_loss],
        $trim(policy_id) not in (select policy_id from stg_policies)
    from claims r
    union all
    select 'claim_payments', to_json(r), payment_id, [payment_date], [payment_type],
        $trim(claim_id) not in (select claim_id from stg_claims)
    from claim_payments r
),
counts as (
    select feed,
        count(content) - count(distinct content) as exact_duplicate,
        count(distinct content) - count(distinct $trim(id)) as stale_version,
        count(*) filter (list_bool_or([d != ($date(d))::varchar for d in dates])) as non_iso_date,
        count(*) filter (list_bool_or([$trim(d) != '' and $date(d) is null for d in dates]))
            as unreadable_date,
        count(*) filter (list_bool_or([c != $code(c) for c in codes])) as unclean_code,
        count(*) filter (is_orphan) as orphan
    from source_freshness
    left join raw_rows using (feed)
    group by feed
)
from (unpivot counts on columns(* exclude feed) into name issue value issue_count)
union all
select 'claims', 'negative_reserve', count(*) from claims where case_reserve_cents < 0
union all
select 'claims', 'reported_before_loss', count(*) from clean_claims where is_reported_date_corrected
