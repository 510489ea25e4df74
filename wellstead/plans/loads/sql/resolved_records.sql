-- The records with a known state and a well number, with their ids in the extended dimensions.
WITH operators AS (FROM (${extend_operator_dimension}) WHERE operator_name <> ''),
counties AS (FROM (${extend_county_dimension}) WHERE county_name <> ''),
statuses AS (
    SELECT status_desc, max(status_id) AS status_id
    FROM (${extend_status_dimension})
    WHERE status_desc <> ''
    GROUP BY status_desc
)
SELECT *
FROM (${known_state_records})
LEFT JOIN operators USING (operator_name)
LEFT JOIN statuses USING (status_desc)
LEFT JOIN counties USING (state_id, county_name)
WHERE source_well_id <> ''
