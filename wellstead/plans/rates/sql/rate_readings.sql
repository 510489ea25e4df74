-- One row per data line and area column, with its month and its rate as they read.
WITH data_lines AS (
    SELECT
        delivery_id, received_at, product, headers, month_no,
        generate_subscripts(lines[2:], 1) AS line_no,
        string_split(unnest(lines[2:]), ',') AS cells
    FROM (${rate_sheets})
    WHERE month_no > 0
),
placed AS (
    SELECT
        delivery_id, received_at, product, line_no, month_no,
        cells[month_no] AS month_cell,
        generate_subscripts(headers, 1) AS column_no,
        unnest(headers) AS header,
        unnest(cells[:len(headers)]) AS rate_cell
    FROM data_lines
),
raw_cells AS (SELECT month_cell AS cell FROM placed UNION SELECT rate_cell FROM placed),
readings AS (${cell_readings})
SELECT
    delivery_id,
    received_at,
    product,
    line_no::INTEGER AS line_no,
    column_no::INTEGER AS column_no,
    regexp_replace(header, '(?s)[\pZ\t-\r\x85]*(Crude Oil|Natural Gas).*', '') AS area,
    area IN (
        'U.S.', 'Federal Offshore Gulf of America', 'Federal Offshore Pacific', 'Other States'
    ) AS is_aggregate,
    m.cell AS month_text,
    r.cell AS rate_text,
    date_trunc('month', m.day)::DATE AS period_month,
    r.number AS rate,
    r.number * 1000 * day(last_day(m.day)) AS volume
FROM placed
LEFT JOIN readings AS m ON m.cell = month_cell
LEFT JOIN readings AS r ON r.cell = rate_cell
WHERE column_no <> month_no
