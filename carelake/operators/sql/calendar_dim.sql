-- One row per day over whole years spanning all fact dates.
WITH events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key, organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type, code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2)) FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
), ledger AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key, providerid AS provider_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_date, upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS transaction_amount, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS outstanding_balance FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), obs AS (
    SELECT encounter AS encounter_id, patient AS patient_key, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS observation_date, code AS observation_code FROM stg_observations WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
), bounds AS (
    SELECT min(d) AS lo, max(d) AS hi FROM (
        SELECT CAST(event_date AS DATE) AS d FROM events
        UNION ALL SELECT service_date FROM ledger
        UNION ALL SELECT CAST(observation_date AS DATE) FROM obs) WHERE d IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31),
                                       INTERVAL 1 DAY)) AS DATE) AS date
    FROM bounds WHERE lo IS NOT NULL
)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(isodow(date) AS INTEGER) AS iso_weekday
FROM days
