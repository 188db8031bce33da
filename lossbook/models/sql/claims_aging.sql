select
    md5(b.product_line_code || '|' || aging_bucket) as aging_sk,
    $as_of as as_of_date,
    b.product_line_code, product_line_name, bucket_order, aging_bucket,
    count(claim_id) as open_claim_count,
    $total(case_reserve) as case_reserve,
    $total(net_paid) as net_paid_to_date,
    $total(incurred_loss) as incurred_loss,
    (((20 * sum(days_open) + count(claim_id)) // nullif(2 * count(claim_id), 0))::bigint * 0.1)
        ::decimal(10, 1) as avg_days_open,
    max(days_open) as max_days_open
from line_buckets b
left join (select * from claims_enriched where is_open) c
    on c.product_line_code = b.product_line_code and days_open between youngest and oldest
group by b.product_line_code, product_line_name, bucket_order, aging_bucket
