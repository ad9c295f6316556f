-- Child key values without a parent row, per declared link.
WITH events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key, organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type, code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2)) FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
), ledger AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key, providerid AS provider_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_date, upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS transaction_amount, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS outstanding_balance FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), obs AS (
    SELECT encounter AS encounter_id, patient AS patient_key, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS observation_date, code AS observation_code FROM stg_observations WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
), codes AS (
    SELECT DISTINCT code AS code_key, 'DIAGNOSIS' AS code_type FROM stg_conditions WHERE code IS NOT NULL
    UNION SELECT code, 'PROCEDURE' FROM stg_procedures WHERE code IS NOT NULL
    UNION SELECT code, 'MEDICATION' FROM stg_medications WHERE code IS NOT NULL
    UNION SELECT code, 'VACCINE' FROM stg_immunizations WHERE code IS NOT NULL
), links AS (
    SELECT 'fact_clinical_events.patient_key' AS link, patient_key AS k FROM events
        WHERE patient_key NOT IN (SELECT id FROM stg_patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_clinical_events.provider_key', provider_key FROM events
        WHERE provider_key NOT IN (SELECT id FROM stg_providers WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_clinical_events.organization_key', organization_key FROM events
        WHERE organization_key NOT IN (SELECT id FROM stg_organizations WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_claims_financials.patient_key', patient_key FROM ledger
        WHERE patient_key NOT IN (SELECT id FROM stg_patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_claims_financials.provider_key', provider_key FROM ledger
        WHERE provider_key NOT IN (SELECT id FROM stg_providers WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_claims_financials.payer_key', payer_key FROM ledger
        WHERE payer_key NOT IN (SELECT id FROM stg_payers WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_observations.patient_key', patient_key FROM obs
        WHERE patient_key NOT IN (SELECT id FROM stg_patients WHERE id IS NOT NULL)
    UNION ALL SELECT 'fact_observations.observation_code', observation_code FROM obs
        WHERE observation_code NOT IN (SELECT code_key FROM codes)
    UNION ALL SELECT 'dim_providers.organization_id', organization FROM stg_providers
        WHERE organization NOT IN (SELECT id FROM stg_organizations WHERE id IS NOT NULL)
)
SELECT link, k AS orphan_key, CAST(count(*) AS BIGINT) AS row_count
FROM links WHERE k IS NOT NULL GROUP BY link, k
