-- The clinician dimension: five provider columns renamed.
SELECT id AS provider_key, organization AS organization_id, name AS provider_name, gender, specialty
FROM stg_providers
