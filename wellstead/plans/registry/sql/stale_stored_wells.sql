WITH latest AS (
    SELECT * FROM (${cleaned_records})
    QUALIFY record_id = max(record_id) OVER (PARTITION BY source_well_id)
),
fields AS (
    SELECT
        well_id,
        unnest(['well_name', 'county_name', 'operator_name', 'status_desc']) AS field_name,
        unnest([w.well_name, w.county_name, w.operator_name, w.status_desc]) AS stored_value,
        unnest([r.well_name, r.county_name, r.operator_name, r.status_desc]) AS latest_value,
        record_id
    FROM (${well_directory}) AS w JOIN latest AS r USING (source_well_id)
)
SELECT * FROM fields WHERE stored_value IS DISTINCT FROM latest_value
