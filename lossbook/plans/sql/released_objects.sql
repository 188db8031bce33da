select 'table' as kind, relation as name, row_count, control_total from full_run
union all
select 'table', * from (values $summary(dim_date, null::int))
union all
select 'extract', * from (values $summary(reserving_extract, coverage_limit_at_loss))
union all
select 'extract', name, row_count, control_total
from (values
    $summary(loss_ratio_by_line, earned_premium),
    $summary(loss_ratio_recent, earned_premium),
    $summary(aging_nonempty, case_reserve),
    $summary(policy_history_example, annual_premium)
) summary(report, row_count, control_total)
join (values
    ('loss_ratio_by_line', 'loss_ratio_by_product_line'),
    ('loss_ratio_recent', 'loss_ratio_monthly_recent'),
    ('aging_nonempty', 'claims_aging'),
    ('policy_history_example', 'dim_policy_scd2_example')
) files(report, name) using (report)
