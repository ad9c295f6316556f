-- NULL or repeated primary keys of the star tables (generated fact ids never repeat).
WITH codes AS (
    SELECT DISTINCT code AS code_key, 'DIAGNOSIS' AS code_type FROM stg_conditions WHERE code IS NOT NULL
    UNION SELECT code, 'PROCEDURE' FROM stg_procedures WHERE code IS NOT NULL
    UNION SELECT code, 'MEDICATION' FROM stg_medications WHERE code IS NOT NULL
    UNION SELECT code, 'VACCINE' FROM stg_immunizations WHERE code IS NOT NULL
), ledger AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key, providerid AS provider_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_date, upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS transaction_amount, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS outstanding_balance FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), keys AS (
    SELECT 'dim_patients' AS table_name, id AS k FROM stg_patients
    UNION ALL SELECT 'dim_providers', id FROM stg_providers
    UNION ALL SELECT 'dim_organizations', id FROM stg_organizations
    UNION ALL SELECT 'dim_payers', id FROM stg_payers
    UNION ALL SELECT 'dim_medical_codes', code_key || '|' || code_type FROM codes
    UNION ALL SELECT 'fact_claims_financials', transaction_id FROM ledger
), counted AS (SELECT table_name, k, count(*) AS n FROM keys GROUP BY table_name, k)
SELECT table_name, k AS key_value, CASE WHEN k IS NULL THEN 'NULL_KEY' ELSE 'DUPLICATE_KEY' END AS violation,
       CAST(n AS BIGINT) AS row_count
FROM counted WHERE k IS NULL OR n > 1
