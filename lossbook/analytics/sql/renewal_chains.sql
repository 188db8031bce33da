with recursive terms as (
    select policy_id, null::varchar as previous_policy_id, policy_id as first_policy_id,
        effective_date as first_effective_date, 1 as term_number
    from stg_policies anti join renewal_links on renewal_id = policy_id
    union all
    select renewal_id, expiring_id, first_policy_id, first_effective_date, term_number + 1
    from terms
    join renewal_links on expiring_id = policy_id and renewal_id is not null
)
select *, max(term_number) over (partition by first_policy_id) as chain_terms from terms
