WITH steps AS (
    SELECT
        *,
        lag(operator_name) OVER (PARTITION BY source_well_id ORDER BY sent_at, record_id) AS seller
    FROM (${cleaned_records})
    WHERE source_well_id <> '' AND operator_name <> ''
)
SELECT
    seller AS from_operator,
    operator_name AS to_operator,
    count(*) AS transfer_count,
    count(DISTINCT source_well_id) AS well_count,
    min(sent_at) AS first_at,
    max(sent_at) AS last_at
FROM steps
WHERE seller <> operator_name
GROUP BY seller, operator_name
