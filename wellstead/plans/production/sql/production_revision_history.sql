WITH starts AS (
    SELECT * FROM (SELECT DISTINCT * FROM production_revisions)
    WHERE state_name IS NOT NULL AND period_month IS NOT NULL
    WINDOW feed AS (PARTITION BY state_name, period_month ORDER BY load_ts, revision_id)
    QUALIFY row_number() OVER feed = 1
        OR oil_bbl IS DISTINCT FROM lag(oil_bbl) OVER feed
        OR gas_mcf IS DISTINCT FROM lag(gas_mcf) OVER feed
)
SELECT
    state_name,
    period_month,
    row_number() OVER versions AS version_no,
    revision_id,
    oil_bbl,
    gas_mcf,
    load_ts AS valid_from,
    lead(load_ts) OVER versions AS valid_to,
    oil_bbl - lag(oil_bbl) OVER versions AS oil_change,
    gas_mcf - lag(gas_mcf) OVER versions AS gas_change
FROM starts
WINDOW versions AS (PARTITION BY state_name, period_month ORDER BY load_ts, revision_id)
