-- The patient dimension: fourteen columns, dates and income typed, nothing filtered.
SELECT id AS patient_key, CASE WHEN regexp_matches(trim(birthdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(birthdate), 1, 10) AS DATE) END AS birth_date, CASE WHEN regexp_matches(trim(deathdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(deathdate), 1, 10) AS DATE) END AS death_date, ssn,
       "first" AS first_name, "last" AS last_name, marital AS marital_status, race, ethnicity, gender,
       CASE WHEN regexp_full_match(trim(income), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(income) AS DECIMAL(18, 2)) END AS income, city, state, county
FROM stg_patients
