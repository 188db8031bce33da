select claim_id, product_line_code,
    case when is_open then 'SCORE' when closed_date < date '2025-07-01' then 'TRAIN' else 'TEST' end
        as split,
    if(is_open, null, net_paid) as actual_cost
from claims_enriched
where is_open or (claim_status = 'CLOSED' and closed_date is not null and net_paid > 0)
