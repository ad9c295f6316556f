-- Events, distinct patients and base cost per month and event type of the clinical timeline.
WITH events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key, organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type, code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2)) FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS month, event_type,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT patient_key) AS BIGINT) AS distinct_patients,
       CAST(sum(base_cost) AS DECIMAL(28, 2)) AS total_base_cost
FROM events WHERE event_date IS NOT NULL
GROUP BY 1, 2
