select a.product_line_code, a.development_month as age,
    if(least(sum(a.cumulative_paid), sum(b.cumulative_paid)) > 0,
        sum(b.cumulative_paid) / sum(a.cumulative_paid), 1) as paid_link,
    if(least(sum(a.cumulative_incurred), sum(b.cumulative_incurred)) > 0,
        sum(b.cumulative_incurred) / sum(a.cumulative_incurred), 1) as incurred_link
from loss_triangle a
join loss_triangle b using (product_line_code, accident_month)
where b.development_month = a.development_month + 1
group by all
