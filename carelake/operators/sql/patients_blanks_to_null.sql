-- The patient dimension with empty or white-space-only text as NULL.
SELECT CASE WHEN regexp_full_match(id, '\s*') THEN NULL ELSE id END AS patient_key,
       CASE WHEN regexp_matches(trim(birthdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(birthdate), 1, 10) AS DATE) END AS birth_date, CASE WHEN regexp_matches(trim(deathdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(deathdate), 1, 10) AS DATE) END AS death_date,
       CASE WHEN regexp_full_match(ssn, '\s*') THEN NULL ELSE ssn END AS ssn,
       CASE WHEN regexp_full_match("first", '\s*') THEN NULL ELSE "first" END AS first_name,
       CASE WHEN regexp_full_match("last", '\s*') THEN NULL ELSE "last" END AS last_name,
       CASE WHEN regexp_full_match(marital, '\s*') THEN NULL ELSE marital END AS marital_status,
       CASE WHEN regexp_full_match(race, '\s*') THEN NULL ELSE race END AS race,
       CASE WHEN regexp_full_match(ethnicity, '\s*') THEN NULL ELSE ethnicity END AS ethnicity,
       CASE WHEN regexp_full_match(gender, '\s*') THEN NULL ELSE gender END AS gender,
       CASE WHEN regexp_full_match(trim(income), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(income) AS DECIMAL(18, 2)) END AS income,
       CASE WHEN regexp_full_match(city, '\s*') THEN NULL ELSE city END AS city,
       CASE WHEN regexp_full_match(state, '\s*') THEN NULL ELSE state END AS state,
       CASE WHEN regexp_full_match(county, '\s*') THEN NULL ELSE county END AS county
FROM stg_patients
