-- The stored wells whose county and that county's state are known, with both names.
SELECT dim_well.*, county_name, state_code
FROM dim_well JOIN (FROM dim_county JOIN dim_state USING (state_id)) USING (county_id)
