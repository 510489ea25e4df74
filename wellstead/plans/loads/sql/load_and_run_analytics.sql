WITH loaded_facts AS (${load_production_fact}),
loaded_counties AS (${extend_county_dimension}),
loaded_wells AS (${load_wells}),
fact_state_production_monthly AS (FROM loaded_facts),
dim_county AS (FROM loaded_counties),
dim_well AS (FROM loaded_wells)
FROM (
    SELECT
        'trailing_totals' AS report, 'WV' AS state_code, 'last 12 months' AS item,
        * EXCLUDE (metric)
    FROM (${trailing_totals})
) UNPIVOT INCLUDE NULLS (figure_value FOR figure_name IN (COLUMNS('total')))
UNION ALL
SELECT 'top_county', state_code, county_name, 'well_count', well_count FROM (${top_county})
UNION ALL
FROM (
    SELECT 'production_per_well', state_code, 'last 12 months', COLUMNS('12mo|wells')::double
    FROM (${production_per_well})
) UNPIVOT INCLUDE NULLS (figure_value FOR figure_name IN (COLUMNS('12mo|wells')))
UNION ALL
FROM (
    SELECT 'year_over_year' AS report, state_code, year::varchar, COLUMNS('oil|gas')
    FROM (${year_over_year})
) UNPIVOT INCLUDE NULLS (figure_value FOR figure_name IN (COLUMNS('oil|gas')))
