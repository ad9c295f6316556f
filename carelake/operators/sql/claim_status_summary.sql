-- Claims, rows and patient balances per current claim status.
WITH per_claim AS (
    SELECT CASE WHEN currentstatus IS NULL OR trim(currentstatus) = '' THEN 'UNKNOWN'
                ELSE upper(trim(currentstatus)) END AS claim_status,
           id, count(*) AS n, max(CASE WHEN regexp_full_match(trim(outstandingp), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstandingp) AS DECIMAL(18, 2)) END) AS owed
    FROM stg_claims WHERE id IS NOT NULL
    GROUP BY 1, 2
)
SELECT claim_status, CAST(count(*) AS BIGINT) AS claims, CAST(sum(n) AS BIGINT) AS claim_rows,
       CAST(coalesce(sum(owed), 0) AS DECIMAL(28, 2)) AS patient_balance,
       CAST(count(*) FILTER (WHERE owed > 0) AS BIGINT) AS claims_with_patient_balance
FROM per_claim GROUP BY claim_status
