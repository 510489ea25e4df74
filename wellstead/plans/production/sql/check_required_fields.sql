SELECT revision_id, 'period_month' AS column_name, 'null' AS cause, count(*) AS copies
FROM production_revisions
WHERE period_month IS NULL
GROUP BY revision_id
UNION ALL
SELECT revision_id, 'state_id', if(state_name IS NULL, 'null', 'unmatched'), count(*)
FROM production_revisions ANTI JOIN dim_state USING (state_name)
GROUP BY revision_id, state_name
