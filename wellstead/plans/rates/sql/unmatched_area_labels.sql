SELECT state_name, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count
FROM (${accepted_volumes}) ANTI JOIN dim_state USING (state_name)
GROUP BY state_name
