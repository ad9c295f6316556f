-- Encounters, distinct patients, base cost and share of all encounters per facility.
WITH events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key, organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type, code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2)) FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
), enc AS (SELECT * FROM events WHERE event_type = 'ENCOUNTER'),
per AS (
    SELECT organization_key, count(*) AS n, count(DISTINCT patient_key) AS p, sum(base_cost) AS cost
    FROM enc GROUP BY organization_key
),
names AS (SELECT id, min(name) AS name FROM stg_organizations GROUP BY id)
SELECT per.organization_key, names.name AS facility_name, CAST(n AS BIGINT) AS encounters,
       CAST(p AS BIGINT) AS distinct_patients, CAST(cost AS DECIMAL(28, 2)) AS total_base_cost,
       CAST(CAST(sign(n) * sign((SELECT count(*) FROM enc)) * ((20000 * abs(n) + abs((SELECT count(*) FROM enc))) // (2 * abs((SELECT count(*) FROM enc)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS encounter_share_pct
FROM per LEFT JOIN names ON names.id = per.organization_key
