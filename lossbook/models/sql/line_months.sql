select *, unnest((select list(calendar_month) from report_months)) as calendar_month
from stg_product_lines
