SELECT
    load_ts::DATE - days_back::INTEGER AS period_start,
    count(DISTINCT revision_id) AS revision_count,
    count(DISTINCT revision_id) FILTER (oil_bbl IS NULL AND gas_mcf IS NULL) AS without_volumes,
    min(period_month) AS oldest_month,
    max(period_month) AS newest_month
FROM (SELECT *, unnest(range(7)) AS days_back FROM production_revisions)
GROUP BY period_start
