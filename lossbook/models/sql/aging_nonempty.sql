select * exclude (aging_sk, product_line_name, bucket_order, incurred_loss)
from claims_aging
where open_claim_count > 0
