select * from claims_enriched semi join stg_product_lines using (product_line_code)
