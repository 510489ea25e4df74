WITH marked AS (
    SELECT
        *,
        (operator_name, status_desc) IS DISTINCT FROM lag((operator_name, status_desc)) OVER well
            OR row_number() OVER well = 1 AS starts_run
    FROM (${cleaned_records})
    WHERE source_well_id <> ''
    WINDOW well AS (PARTITION BY source_well_id ORDER BY sent_at, record_id)
),
numbered AS (
    SELECT *, count(*) FILTER (starts_run) OVER well AS version_no
    FROM marked
    WINDOW well AS (PARTITION BY source_well_id ORDER BY sent_at, record_id)
)
SELECT
    source_well_id,
    version_no,
    operator_name,
    status_desc,
    min(sent_at) AS valid_from,
    lead(min(sent_at)) OVER (PARTITION BY source_well_id ORDER BY version_no) AS valid_to,
    count(*) AS record_count
FROM numbered
GROUP BY source_well_id, version_no, operator_name, status_desc
