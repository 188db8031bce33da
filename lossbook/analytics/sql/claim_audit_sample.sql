with drawn as (
    select claim_id, product_line_code, stratum, incurred_loss,
        count(*) over whole as stratum_size,
        row_number() over (whole order by md5('2025-12|' || claim_id), claim_id) as place
    from (select *, if(incurred_loss >= 25000, 'LARGE', 'STANDARD') as stratum from line_claims)
    window whole as (partition by product_line_code, stratum)
)
select * exclude (place),
    stratum_size / count(*) over (partition by product_line_code, stratum) as weight
from drawn
where stratum = 'LARGE' or place <= (stratum_size + 19) // 20
