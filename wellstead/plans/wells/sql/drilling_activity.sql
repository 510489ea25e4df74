WITH spuds AS (
    SELECT
        state_code,
        operator_id,
        year(spud_date)::INTEGER AS spud_year,
        year(min(spud_date) OVER (PARTITION BY state_code, operator_id)) AS first_year
    FROM dim_well JOIN dim_state USING (state_id)
    WHERE spud_date IS NOT NULL
)
SELECT
    state_code,
    spud_year,
    count(*) AS wells_drilled,
    sum(count(*)) OVER (PARTITION BY state_code ORDER BY spud_year)::BIGINT AS wells_to_date,
    count(DISTINCT operator_id) AS operator_count,
    count(DISTINCT operator_id) FILTER (spud_year = first_year) AS new_operators
FROM spuds
GROUP BY state_code, spud_year
