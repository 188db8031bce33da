select *, unnest([
    {bucket_order: 1, aging_bucket: '0-30 days', youngest: 0, oldest: 30},
    {bucket_order: 2, aging_bucket: '31-90 days', youngest: 31, oldest: 90},
    {bucket_order: 3, aging_bucket: '91-180 days', youngest: 91, oldest: 180},
    {bucket_order: 4, aging_bucket: '181-365 days', youngest: 181, oldest: 365},
    {bucket_order: 5, aging_bucket: '365+ days', youngest: 366, oldest: 100000}
], recursive := true)
from stg_product_lines
