-- The cleaned records, with their time of sending and whether they pass the range checks.
SELECT
    record_id,
    sent_at,
    max(text) FILTER (column_name = 'api_wellno') AS source_well_id,
    max(text) FILTER (column_name = 'well_name') AS well_name,
    state_code,
    array_to_string(
        [
            upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(max(text) FILTER (column_name = 'county'), '\pL+|\PL+|^$')
        ],
        ''
    ) AS county_name,
    max(text) FILTER (column_name = 'company_name') AS operator_name,
    max(text) FILTER (column_name = 'generalwellstatus') AS status_desc,
    max(number) FILTER (column_name = 'surface_latitude') AS latitude,
    max(number) FILTER (column_name = 'surface_longitude') AS longitude,
    max(day) FILTER (column_name = 'date_spudded') AS spud_date,
    max(day) FILTER (column_name = 'dt_mod') AS last_updated,
    coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS coord_valid,
    coalesce(abs(latitude) <= 90, true) AND coalesce(abs(longitude) <= 180, true) AS in_range
FROM (${registry_cells})
GROUP BY record_id, sent_at, state_code
