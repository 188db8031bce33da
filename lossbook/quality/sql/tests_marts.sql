select *, if(violations = 0, 'PASS', 'ERROR') as status
from (values
    ('loss_ratio_monthly', 'product_line_code+calendar_month', 'combination', (
        select count(*) from (
            select product_line_code, calendar_month
            from loss_ratio_monthly group by all having count(*) > 1))),
    $unique(loss_ratio_monthly, loss_ratio_month_sk),
    $not_null(loss_ratio_monthly, loss_ratio_month_sk),
    $relationship(loss_ratio_monthly, product_line_code, stg_product_lines, product_line_code),
    $non_negative(loss_ratio_monthly, written_premium),
    $non_negative(loss_ratio_monthly, earned_premium),
    ('claims_aging', 'product_line_code+aging_bucket', 'combination', (
        select count(*) from (
            select product_line_code, aging_bucket
            from claims_aging group by all having count(*) > 1))),
    $unique(claims_aging, aging_sk),
    $not_null(claims_aging, aging_sk),
    $accepted(claims_aging, aging_bucket,
        '0-30 days|31-90 days|91-180 days|181-365 days|365+ days'),
    $not_null(claims_aging, open_claim_count),
    $non_negative(claims_aging, open_claim_count),
    $non_negative(claims_aging, case_reserve)
) results(relation, subject, test, violations)
