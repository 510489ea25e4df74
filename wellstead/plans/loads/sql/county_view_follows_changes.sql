WITH counties AS (${extend_county_dimension}),
wells AS (${load_wells}),
loaded AS (
    WITH dim_county AS (FROM counties), dim_well AS (FROM wells)
    FROM (${wells_by_county_view})
)
SELECT 'stored' AS stage, * FROM (${wells_by_county_view})
UNION ALL SELECT 'loaded', * FROM loaded
UNION ALL SELECT 'deleted', * FROM loaded ANTI JOIN removal_requests USING (county_id)
