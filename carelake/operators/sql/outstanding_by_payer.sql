-- Charges, payments and outstanding balance per claim primary payer.
WITH fact AS (
    SELECT claimid, upper(type) AS t, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amt, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS os
    FROM stg_claims_transactions
    WHERE id IS NOT NULL AND claimid IS NOT NULL AND patientid IS NOT NULL
), payer AS (SELECT id, min(primarypayer) AS payer_key FROM stg_claims GROUP BY id),
lines AS (SELECT f.*, p.payer_key FROM fact f LEFT JOIN payer p ON p.id = f.claimid),
names AS (SELECT id, min(name) AS name FROM stg_payers GROUP BY id)
SELECT l.payer_key, n.name AS payer_name, CAST(count(*) AS BIGINT) AS line_items,
       CAST(coalesce(sum(CASE WHEN trim(t) = 'CHARGE' THEN amt END), 0) AS DECIMAL(28, 2)) AS charged,
       CAST(coalesce(sum(CASE WHEN trim(t) = 'PAYMENT' THEN amt END), 0) AS DECIMAL(28, 2)) AS paid,
       CAST(coalesce(sum(os), 0) AS DECIMAL(28, 2)) AS outstanding
FROM lines l LEFT JOIN names n ON n.id = l.payer_key
GROUP BY l.payer_key, n.name
