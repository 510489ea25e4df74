WITH described AS (
    SELECT state_code, county_name, coalesce(status_desc, '(none)') AS status_desc
    FROM (${county_wells}) LEFT JOIN dim_well_status USING (status_id)
),
levels AS (
    SELECT 'county' AS area_level, * FROM described
    UNION ALL
    SELECT 'state', state_code, NULL, status_desc FROM described
    UNION ALL
    SELECT 'all', NULL, NULL, status_desc FROM described
)
SELECT *, 100 * well_count / sum(well_count) OVER area AS share_pct
FROM (SELECT *, count(*) AS well_count FROM levels GROUP BY ALL)
WINDOW area AS (PARTITION BY area_level, state_code, county_name)
