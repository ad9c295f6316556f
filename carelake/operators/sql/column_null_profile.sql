-- NULLs per column of the eight star tables, only columns with any, most missing first.
-- Generated fact ids are never NULL and are left out.
WITH dim_patients AS (
    SELECT id AS patient_key, CASE WHEN regexp_matches(trim(birthdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(birthdate), 1, 10) AS DATE) END AS birth_date, CASE WHEN regexp_matches(trim(deathdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(deathdate), 1, 10) AS DATE) END AS death_date, ssn,
           "first" AS first_name, "last" AS last_name, marital AS marital_status, race, ethnicity, gender,
           CASE WHEN regexp_full_match(trim(income), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(income) AS DECIMAL(18, 2)) END AS income, city, state, county FROM stg_patients
),
dim_providers AS (
    SELECT id AS provider_key, organization AS organization_id, name AS provider_name, gender, specialty
    FROM stg_providers
),
dim_organizations AS (
    SELECT id AS organization_key, name AS facility_name, city, state, zip, location AS location_wkt
    FROM stg_organizations
),
dim_payers AS (
    SELECT id AS payer_key, name AS payer_name, ownership AS ownership_type, CASE WHEN regexp_full_match(trim(revenue), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(revenue) AS DECIMAL(18, 2)) END AS revenue,
           CASE WHEN regexp_full_match(trim(unique_customers), '-?[0-9]+')
                THEN try_cast(trim(unique_customers) AS INTEGER) END AS unique_customers FROM stg_payers
),
dim_medical_codes AS (
    SELECT code AS code_key, code_type, min(CASE WHEN description IS NOT NULL
               THEN {'k': lower(description), 'd': description} END).d AS code_description
    FROM (SELECT code, 'DIAGNOSIS' AS code_type, description FROM stg_conditions WHERE code IS NOT NULL
          UNION ALL SELECT code, 'PROCEDURE', description FROM stg_procedures WHERE code IS NOT NULL
          UNION ALL SELECT code, 'MEDICATION', description FROM stg_medications WHERE code IS NOT NULL
          UNION ALL SELECT code, 'VACCINE', description FROM stg_immunizations WHERE code IS NOT NULL)
    GROUP BY code, code_type
),
fact_clinical_events AS (
    SELECT id AS encounter_id, patient AS patient_key, provider AS provider_key,
           organization AS organization_key, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS event_date, 'ENCOUNTER' AS event_type,
           code AS medical_code, CASE WHEN regexp_full_match(trim(base_encounter_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_encounter_cost) AS DECIMAL(18, 2)) END AS base_cost FROM stg_encounters WHERE id IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'CONDITION', code, CAST(0 AS DECIMAL(18, 2))
        FROM stg_conditions WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'PROCEDURE', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END
        FROM stg_procedures WHERE encounter IS NOT NULL AND patient IS NOT NULL
    UNION ALL SELECT encounter, patient, NULL, NULL, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END, 'IMMUNIZATION', code, CASE WHEN regexp_full_match(trim(base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(base_cost) AS DECIMAL(18, 2)) END
        FROM stg_immunizations WHERE encounter IS NOT NULL AND patient IS NOT NULL
),
fact_claims_financials AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key,
           providerid AS provider_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_date,
           upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS transaction_amount,
           CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS outstanding_balance
    FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
),
fact_observations AS (
    SELECT encounter AS encounter_id, patient AS patient_key, CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS observation_date,
           code AS observation_code, value AS result_value,
           CASE WHEN upper(rtrim(type)) = 'NUMERIC' AND regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS result_numeric, units AS measurement_units
    FROM stg_observations WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
),
profile AS (
    SELECT 'dim_patients' AS table_name, 'patient_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE patient_key IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'birth_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE birth_date IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'death_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE death_date IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'ssn' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ssn IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'first_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE first_name IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'last_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE last_name IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'marital_status' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE marital_status IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'race' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE race IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'ethnicity' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ethnicity IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'gender' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'income' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE income IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE state IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_patients' AS table_name, 'county' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE county IS NULL) AS null_count FROM dim_patients
    UNION ALL SELECT 'dim_providers' AS table_name, 'provider_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider_key IS NULL) AS null_count FROM dim_providers
    UNION ALL SELECT 'dim_providers' AS table_name, 'organization_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE organization_id IS NULL) AS null_count FROM dim_providers
    UNION ALL SELECT 'dim_providers' AS table_name, 'provider_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider_name IS NULL) AS null_count FROM dim_providers
    UNION ALL SELECT 'dim_providers' AS table_name, 'gender' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE gender IS NULL) AS null_count FROM dim_providers
    UNION ALL SELECT 'dim_providers' AS table_name, 'specialty' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE specialty IS NULL) AS null_count FROM dim_providers
    UNION ALL SELECT 'dim_organizations' AS table_name, 'organization_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE organization_key IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_organizations' AS table_name, 'facility_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE facility_name IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_organizations' AS table_name, 'city' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE city IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_organizations' AS table_name, 'state' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE state IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_organizations' AS table_name, 'zip' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE zip IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_organizations' AS table_name, 'location_wkt' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE location_wkt IS NULL) AS null_count FROM dim_organizations
    UNION ALL SELECT 'dim_payers' AS table_name, 'payer_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE payer_key IS NULL) AS null_count FROM dim_payers
    UNION ALL SELECT 'dim_payers' AS table_name, 'payer_name' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE payer_name IS NULL) AS null_count FROM dim_payers
    UNION ALL SELECT 'dim_payers' AS table_name, 'ownership_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE ownership_type IS NULL) AS null_count FROM dim_payers
    UNION ALL SELECT 'dim_payers' AS table_name, 'revenue' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE revenue IS NULL) AS null_count FROM dim_payers
    UNION ALL SELECT 'dim_payers' AS table_name, 'unique_customers' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE unique_customers IS NULL) AS null_count FROM dim_payers
    UNION ALL SELECT 'dim_medical_codes' AS table_name, 'code_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE code_key IS NULL) AS null_count FROM dim_medical_codes
    UNION ALL SELECT 'dim_medical_codes' AS table_name, 'code_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE code_type IS NULL) AS null_count FROM dim_medical_codes
    UNION ALL SELECT 'dim_medical_codes' AS table_name, 'code_description' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE code_description IS NULL) AS null_count FROM dim_medical_codes
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'encounter_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE encounter_id IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'patient_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE patient_key IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'provider_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider_key IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'organization_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE organization_key IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'event_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE event_date IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'event_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE event_type IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'medical_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE medical_code IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_clinical_events' AS table_name, 'base_cost' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE base_cost IS NULL) AS null_count FROM fact_clinical_events
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'transaction_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'claim_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE claim_id IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'patient_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE patient_key IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'provider_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE provider_key IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'payer_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE payer_key IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'service_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE service_date IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'transaction_type' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_type IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'transaction_amount' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE transaction_amount IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_claims_financials' AS table_name, 'outstanding_balance' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE outstanding_balance IS NULL) AS null_count FROM fact_claims_financials
    UNION ALL SELECT 'fact_observations' AS table_name, 'encounter_id' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE encounter_id IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'patient_key' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE patient_key IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'observation_date' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE observation_date IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'observation_code' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE observation_code IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'result_value' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE result_value IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'result_numeric' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE result_numeric IS NULL) AS null_count FROM fact_observations
    UNION ALL SELECT 'fact_observations' AS table_name, 'measurement_units' AS column_name, count(*) AS total_rows, count(*) FILTER (WHERE measurement_units IS NULL) AS null_count FROM fact_observations
)
SELECT 'analytics' AS schema_name, table_name, column_name, CAST(total_rows AS BIGINT) AS total_rows,
       CAST(null_count AS BIGINT) AS null_count,
       CAST(CAST((20000 * null_count + total_rows) // (2 * total_rows) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS null_pct
FROM profile WHERE null_count > 0
ORDER BY null_pct DESC, table_name
