-- Monthly charges, payments and collection rate per place of service.
WITH lines AS (
    SELECT placeofservice, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS day, upper(trim(type)) AS kind, CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amt
    FROM stg_claims_transactions
), per AS (
    SELECT placeofservice, CAST(date_trunc('month', day) AS DATE) AS month,
           coalesce(sum(CASE WHEN kind = 'CHARGE' THEN amt END), 0) AS charges,
           coalesce(sum(CASE WHEN kind = 'PAYMENT' THEN amt END), 0) AS payments
    FROM lines WHERE day IS NOT NULL AND kind IN ('CHARGE', 'PAYMENT')
    GROUP BY 1, 2
)
SELECT placeofservice AS facility_key, month, CAST(charges AS DECIMAL(28, 2)) AS charges,
       CAST(payments AS DECIMAL(28, 2)) AS payments,
       CASE WHEN charges <> 0 THEN CAST(CAST(sign(CAST(payments * 100 AS HUGEINT)) * sign(CAST(charges * 100 AS HUGEINT)) * ((20000 * abs(CAST(payments * 100 AS HUGEINT)) + abs(CAST(charges * 100 AS HUGEINT))) // (2 * abs(CAST(charges * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) END AS collection_rate_pct
FROM per
