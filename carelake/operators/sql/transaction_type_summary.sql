-- Ledger fact lines, distinct claims, amount and outstanding per transaction type.
WITH fact AS (
    SELECT claimid, upper(type) AS transaction_type, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amt, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS os
    FROM stg_claims_transactions
    WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
)
SELECT transaction_type, CAST(count(*) AS BIGINT) AS line_items,
       CAST(count(DISTINCT claimid) AS BIGINT) AS distinct_claims,
       CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amount,
       CAST(sum(os) AS DECIMAL(28, 2)) AS total_outstanding
FROM fact GROUP BY transaction_type
