-- Clinical events with the description of their code under the event's code type.
WITH events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key, organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type, code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2)) FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
), codes AS (
    SELECT code, 'DIAGNOSIS' AS code_type, description FROM stg_conditions WHERE code IS NOT NULL
    UNION ALL SELECT code, 'PROCEDURE', description FROM stg_procedures WHERE code IS NOT NULL
    UNION ALL SELECT code, 'MEDICATION', description FROM stg_medications WHERE code IS NOT NULL
    UNION ALL SELECT code, 'VACCINE', description FROM stg_immunizations WHERE code IS NOT NULL
), dim AS (
    SELECT code, code_type,
           min(CASE WHEN description IS NOT NULL THEN {'k': lower(description), 'd': description} END).d AS d
    FROM codes GROUP BY code, code_type
)
SELECT e.encounter_id, e.patient_key, e.event_date, e.event_type, e.medical_code,
       dim.d AS code_description
FROM events e
LEFT JOIN dim ON dim.code = e.medical_code
 AND dim.code_type = CASE e.event_type WHEN 'CONDITION' THEN 'DIAGNOSIS' WHEN 'PROCEDURE' THEN 'PROCEDURE'
                                       WHEN 'IMMUNIZATION' THEN 'VACCINE' END
