-- The ten procedure codes with the largest charged amount.
WITH per AS (
    SELECT procedure AS code, count(*) AS n, coalesce(sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END), 0) AS charged
    FROM stg_claims_transactions
    WHERE upper(trim(type)) = 'CHARGE' AND trim(procedure) <> ''
    GROUP BY procedure
)
SELECT CAST(row_number() OVER (ORDER BY charged DESC, code) AS INTEGER) AS rank, code AS procedure_code,
       CAST(n AS BIGINT) AS charge_lines, CAST(charged AS DECIMAL(28, 2)) AS charged_amount
FROM per ORDER BY charged DESC, code LIMIT 10
