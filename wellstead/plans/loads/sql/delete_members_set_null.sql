WITH counties AS (SELECT county_id FROM dim_county SEMI JOIN removal_requests USING (county_id)),
operators AS (SELECT operator_id FROM dim_operator SEMI JOIN removal_requests USING (operator_id)),
statuses AS (SELECT status_id FROM dim_well_status SEMI JOIN removal_requests USING (status_id))
SELECT * REPLACE (
    if(county_id IN (FROM counties), NULL, county_id) AS county_id,
    if(operator_id IN (FROM operators), NULL, operator_id) AS operator_id,
    if(status_id IN (FROM statuses), NULL, status_id) AS status_id
)
FROM dim_well
