-- Load summary of the star build: rows published and quarantined per star table. A row is
-- quarantined for a NULL required column, a repeated primary key (every copy) or a non-null
-- link without a surviving parent; dimensions are settled before facts.
WITH dims AS (
    SELECT 'dim_patients' AS t, id AS k FROM stg_patients
    UNION ALL SELECT 'dim_providers', id FROM stg_providers
    UNION ALL SELECT 'dim_organizations', id FROM stg_organizations
    UNION ALL SELECT 'dim_payers', id FROM stg_payers
), dim_counts AS (
    SELECT t, k, count(*) AS n FROM dims GROUP BY t, k
), good_keys AS (
    SELECT t, k FROM dim_counts WHERE k IS NOT NULL AND n = 1
), dim_summary AS (
    SELECT t AS table_name, sum(CASE WHEN k IS NOT NULL AND n = 1 THEN n ELSE 0 END) AS published,
           sum(CASE WHEN k IS NULL OR n > 1 THEN n ELSE 0 END) AS quarantined
    FROM dim_counts GROUP BY t
), codes AS (
    SELECT DISTINCT code, 'DIAGNOSIS' AS code_type FROM stg_conditions WHERE code IS NOT NULL
    UNION SELECT code, 'PROCEDURE' FROM stg_procedures WHERE code IS NOT NULL
    UNION SELECT code, 'MEDICATION' FROM stg_medications WHERE code IS NOT NULL
    UNION SELECT code, 'VACCINE' FROM stg_immunizations WHERE code IS NOT NULL
), events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key,
           organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END FROM stg_conditions
        WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END FROM stg_procedures
        WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END FROM stg_immunizations
        WHERE encounter IS NOT NULL AND patient IS NOT NULL
), event_flags AS (
    SELECT encounter_id IS NULL OR patient_key IS NULL OR event_date IS NULL
           OR (patient_key IS NOT NULL AND patient_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_patients'))
           OR (provider_key IS NOT NULL AND provider_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_providers'))
           OR (organization_key IS NOT NULL
               AND organization_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_organizations')) AS bad
    FROM events
), ledger AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key, providerid AS provider_key,
           count(*) OVER (PARTITION BY id) AS copies
    FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), ledger_flags AS (
    SELECT copies > 1
           OR patient_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_patients')
           OR (provider_key IS NOT NULL AND provider_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_providers'))
           AS bad
    FROM ledger
), observations AS (
    SELECT patient AS patient_key, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS observation_date FROM stg_observations
    WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
), observation_flags AS (
    SELECT observation_date IS NULL
           OR patient_key NOT IN (SELECT k FROM good_keys WHERE t = 'dim_patients') AS bad
    FROM observations
)
SELECT table_name, CAST(published AS BIGINT) AS rows_published, CAST(quarantined AS BIGINT) AS rows_quarantined
FROM dim_summary
UNION ALL SELECT 'dim_medical_codes', count(*), 0 FROM codes
UNION ALL SELECT 'fact_clinical_events', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM event_flags
UNION ALL SELECT 'fact_claims_financials', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM ledger_flags
UNION ALL SELECT 'fact_observations', count(*) FILTER (WHERE NOT bad), count(*) FILTER (WHERE bad) FROM observation_flags
