select
    strftime(date_day, '%Y%m%d')::int as date_key,
    date_day,
    year(date_day)::int as calendar_year,
    quarter(date_day)::int as calendar_quarter,
    month(date_day)::int as calendar_month,
    monthname(date_day) as month_name,
    $month(date_day) as month_start_date,
    last_day(date_day) as month_end_date,
    date_trunc('quarter', date_day)::date as quarter_start_date,
    isodow(date_day)::int as iso_day_of_week,
    iso_day_of_week > 5 as is_weekend,
    day(date_day + 1) = 1 as is_month_end
from (select unnest(range(date '2023-01-01', date '2027-01-01', interval 1 day))::date as date_day)
