with records as (
    select *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){6}') as is_well_formed,
        [
            nullif(if(field like '"%', replace(field[2:-2], '""', '"'), field), '')
            for field in regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
        ] as fields
    from payment_file_lines
    where line_number > 1 and line_text != ''
),
judged as (
    select *,
        case
            when file_name not in (
                select file_name from payment_file_lines
                where line_number = 1 and line_text
                    = 'payment_id,claim_id,payment_date,payment_type,amount_cents,_loaded_at'
            ) then 'BAD_HEADER'
            when not is_well_formed then 'BAD_FIELDS'
            when fields[1] is null then 'NO_ID'
            when not regexp_full_match(fields[5], '-?[0-9]+')
                or (fields[5] is not null and try_cast(fields[5] as bigint) is null)
                then 'BAD_AMOUNT'
            when (strftime(try_cast(fields[6] as timestamp), '%Y-%m-%d %H:%M:%S') = fields[6])
                is not true then 'BAD_TIME'
            else 'OK'
        end as verdict
    from records
)
select file_name, line_number, verdict,
    kept[1] as payment_id, kept[2] as claim_id, kept[3] as payment_date, kept[4] as payment_type,
    kept[5]::bigint as amount_cents, kept[6]::timestamp as _loaded_at
from (select *, if(verdict = 'OK', fields, null) as kept from judged)
