-- Encounters and distinct patients per clinician, with specialty and organization.
WITH per AS (
    SELECT provider, count(*) AS n, count(DISTINCT patient) AS p
    FROM stg_encounters WHERE id IS NOT NULL GROUP BY provider
), attrs AS (
    SELECT id, min(name) AS name, min(specialty) AS specialty, min(organization) AS org
    FROM stg_providers GROUP BY id
)
SELECT per.provider AS provider_key, attrs.name AS provider_name, attrs.specialty,
       attrs.org AS organization_id, CAST(n AS BIGINT) AS encounters, CAST(p AS BIGINT) AS distinct_patients
FROM per LEFT JOIN attrs ON attrs.id = per.provider
