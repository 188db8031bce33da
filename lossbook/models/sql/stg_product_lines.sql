select
    $code(product_line_code) as product_line_code,
    $trim(product_line_name) as product_line_name,
    $trim(line_of_business) as line_of_business,
    target_loss_ratio,
    is_active
from product_lines
