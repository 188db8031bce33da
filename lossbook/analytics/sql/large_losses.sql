select product_line_code, year(loss_date)::int as accident_year,
    (row_number() over ranking)::int as loss_rank,
    claim_id, policy_id, cause_of_loss, claim_status, incurred_loss,
    incurred_loss / sum(incurred_loss) over whole_year as share,
    sum(incurred_loss) over ranking / sum(incurred_loss) over whole_year as cumulative_share
from line_claims
where loss_date is not null and incurred_loss > 0
window whole_year as (partition by product_line_code, year(loss_date)),
    ranking as (whole_year order by incurred_loss desc, claim_id)
qualify loss_rank <= 20
