WITH classes AS (
    SELECT
        column_name,
        cell,
        CASE
            WHEN text IS NULL THEN 'missing'
            WHEN text = '' THEN 'blank'
            WHEN column_name LIKE 'surface%' AND number IS NULL THEN 'junk'
            WHEN column_name IN ('date_spudded', 'dt_mod') AND day IS NULL THEN 'junk'
            ELSE 'good'
        END AS class
    FROM (${registry_cells})
),
raw_columns AS (
    SELECT unnest([
        'api_wellno', 'well_name', 'county', 'company_name', 'generalwellstatus',
        'surface_latitude', 'surface_longitude', 'date_spudded', 'dt_mod'
    ]) AS column_name
)
SELECT
    column_name,
    count(*) FILTER (class = 'missing') AS missing_cells,
    count(*) FILTER (class = 'blank') AS blank_cells,
    count(*) FILTER (class = 'junk') AS junk_cells,
    count(*) FILTER (class = 'good') AS good_cells,
    coalesce(max(length(cell)), 0)::INTEGER AS max_length
FROM raw_columns LEFT JOIN classes USING (column_name)
GROUP BY column_name
