SELECT 'stopped' AS stage, * FROM (${stored_census})
UNION ALL
SELECT unnest(['restarted', 'repeated']), * FROM (${loaded_census})
