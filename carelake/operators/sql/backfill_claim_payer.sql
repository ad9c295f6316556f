-- Ledger fact lines with the smallest primary payer of their claim.
WITH fact AS (
    SELECT id AS transaction_id, claimid AS claim_id, patientid AS patient_key, providerid AS provider_key, CAST(NULL AS VARCHAR) AS payer_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_date, upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS transaction_amount, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS outstanding_balance FROM stg_claims_transactions WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), payer AS (SELECT id, min(primarypayer) AS payer_key FROM stg_claims GROUP BY id)
SELECT f.transaction_id, f.claim_id, p.payer_key
FROM fact f LEFT JOIN payer p ON p.id = f.claim_id
