WITH counted AS (
    SELECT
        state_id,
        (SELECT count(*) FROM dim_county WHERE state_id = r.state_id) AS county_refs,
        (SELECT count(*) FROM dim_well WHERE state_id = r.state_id) AS well_refs,
        (SELECT count(*) FROM fact_state_production_monthly WHERE state_id = r.state_id)
            AS fact_refs
    FROM (SELECT DISTINCT state_id FROM removal_requests WHERE state_id IS NOT NULL) AS r
)
SELECT
    state_id,
    CASE
        WHEN state_id NOT IN (SELECT state_id FROM dim_state) THEN 'not_found'
        WHEN county_refs + well_refs + fact_refs > 0 THEN 'blocked'
        ELSE 'deleted'
    END AS outcome,
    county_refs, well_refs, fact_refs
FROM counted
