with findings as (
    select $trim(claim_id) as claim, decided_date, $code(outcome) = 'FRAUD' as is_fraud
    from claim_investigations
    where $code(outcome) in ('FRAUD', 'CLEARED') and decided_date is not null
    qualify row_number() over (
        partition by claim order by decided_date desc, investigation_id desc) = 1
)
select claim_id,
    case
        when decided_date is null then 'SCORE'
        when decided_date < date '2025-07-01' then 'TRAIN'
        else 'TEST'
    end as split,
    is_fraud
from claims_enriched
left join findings on claim_id = claim
