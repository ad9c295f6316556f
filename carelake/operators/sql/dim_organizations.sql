-- The facility dimension: six organization columns renamed.
SELECT id AS organization_key, name AS facility_name, city, state, zip, location AS location_wkt
FROM stg_organizations
