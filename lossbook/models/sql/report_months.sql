select month::date as calendar_month
from generate_series(date '2024-01-01', $as_of, interval 1 month) months(month)
