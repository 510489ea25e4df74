SELECT delivery_id, product, line_no, column_no, area, month_text, rate_text FROM (${rate_readings})
