-- One row per registry record and raw column, with the readings of its cell.
WITH raw_cells AS (
    SELECT record_id, sent_at, state_code, column_name, cell
    FROM well_registry
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        api_wellno, well_name, county, company_name, generalwellstatus,
        surface_latitude, surface_longitude, date_spudded, dt_mod
    ))
),
readings AS (${cell_readings})
SELECT * FROM raw_cells LEFT JOIN readings USING (cell)
