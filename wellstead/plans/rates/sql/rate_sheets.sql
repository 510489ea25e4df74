-- One row per rate file, with its lines and its stripped headers.
WITH files AS (
    SELECT delivery_id, received_at, 'oil' AS product, oil_csv AS content FROM rate_deliveries
    UNION ALL
    SELECT delivery_id, received_at, 'gas', gas_csv FROM rate_deliveries
)
SELECT
    *,
    [line FOR line IN regexp_split_to_array(content, '\r?\n') IF line <> ''] AS lines,
    [
        regexp_replace(header, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
        FOR header IN string_split(lines[1], ',')
    ] AS headers,
    list_position(headers, 'Month') AS month_no
FROM files
