-- The raw encounter extract with times and money typed.
SELECT id, patient, encounterclass, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS start_time, CASE WHEN regexp_full_match(trim(stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(stop), 'Z'), 'T', ' ') AS TIMESTAMP) END AS stop_time,
       CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_encounter_cost, CASE WHEN regexp_full_match(trim(total_claim_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(total_claim_cost) AS DECIMAL(18, 2)) END AS total_claim_cost,
       CASE WHEN regexp_full_match(trim(payer_coverage), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(payer_coverage) AS DECIMAL(18, 2)) END AS payer_coverage
FROM stg_encounters
