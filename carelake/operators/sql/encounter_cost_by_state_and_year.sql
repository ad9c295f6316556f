-- Encounters, distinct patients and base cost per facility state and year.
WITH enc AS (
    SELECT patient, organization, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS cost
    FROM stg_encounters WHERE id IS NOT NULL
), states AS (
    SELECT id, min(upper(trim(state))) AS s FROM stg_organizations GROUP BY id
)
SELECT states.s AS facility_state, CAST(year(ts) AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS encounters,
       CAST(count(DISTINCT patient) AS BIGINT) AS distinct_patients,
       CAST(sum(cost) AS DECIMAL(28, 2)) AS total_base_cost
FROM enc LEFT JOIN states ON states.id = enc.organization
WHERE ts IS NOT NULL
GROUP BY 1, 2
