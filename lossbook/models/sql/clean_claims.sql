select
    $trim(claim_id) as claim_id,
    $trim(claim_number) as claim_number,
    $trim(policy_id) as policy_id,
    lost as loss_date,
    if(reported < lost, lost, reported) as reported_date,
    $date(closed_date) as closed_date,
    $code(claim_status) as claim_status,
    $code(cause_of_loss) as cause_of_loss,
    if(case_reserve_cents < 0, 0, $dollars(case_reserve_cents)) as case_reserve,
    reported < lost as is_reported_date_corrected,
    case_reserve_cents < 0 as is_reserve_corrected,
    _loaded_at
from (select *, $date(loss_date) as lost, $date(reported_date) as reported from claims)
