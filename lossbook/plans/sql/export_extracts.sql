with records as (
    select 'loss_ratio_by_product_line' as extract_name,
        row_number() over (order by earned_premium desc, product_line_code) as position,
        concat_ws(',', $csv(product_line_code), $csv(product_line_name), written_premium,
            earned_premium, paid_loss, incurred_loss, claim_count, $csv(incurred_loss_ratio),
            $csv(rolling_12m_loss_ratio), $csv(target_loss_ratio),
            $csv(rolling_12m_variance_to_target)) as line_text
    from loss_ratio_by_line
    union all
    select 'loss_ratio_monthly_recent',
        row_number() over (order by calendar_month, product_line_code),
        concat_ws(',', calendar_month, $csv(product_line_code), written_premium, earned_premium,
            paid_loss, incurred_loss, claim_count, $csv(paid_loss_ratio),
            $csv(incurred_loss_ratio), $csv(rolling_12m_loss_ratio))
    from loss_ratio_recent
    union all
    select 'claims_aging',
        row_number() over (order by product_line_code, max_days_open),
        concat_ws(',', as_of_date, $csv(product_line_code), aging_bucket, open_claim_count,
            case_reserve, net_paid_to_date, avg_days_open, max_days_open)
    from aging_nonempty
    union all
    select 'dim_policy_scd2_example',
        version_number,
        concat_ws(',', $csv(policy_id), version_number, policy_status, $csv(annual_premium),
            $csv(coverage_limit), $csv(deductible), $csv(effective_from), effective_to,
            if(is_current, 'True', 'False'))
    from policy_history_example
    union all
    values
        ('loss_ratio_by_product_line', 0, 'product_line_code,product_line_name,written_premium,'
            || 'earned_premium,paid_loss,incurred_loss,claim_count,incurred_loss_ratio,'
            || 'rolling_12m_loss_ratio,target_loss_ratio,rolling_12m_variance_to_target'),
        ('loss_ratio_monthly_recent', 0, 'calendar_month,product_line_code,written_premium,'
            || 'earned_premium,paid_loss,incurred_loss,claim_count,paid_loss_ratio,'
            || 'incurred_loss_ratio,rolling_12m_loss_ratio'),
        ('claims_aging', 0, 'as_of_date,product_line_code,aging_bucket,open_claim_count,'
            || 'case_reserve,net_paid_to_date,avg_days_open,max_days_open'),
        ('dim_policy_scd2_example', 0, 'policy_id,version_number,policy_status,annual_premium,'
            || 'coverage_limit,deductible,effective_from,effective_to,is_current')
)
select extract_name, (position + 1)::int as line_number, line_text from records
