-- The cleaned records of known states, with the state's id.
SELECT * EXCLUDE (state_name) FROM (${cleaned_records}) JOIN dim_state USING (state_code)
