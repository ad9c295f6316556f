-- Open charge balances by days from the service day to 2024-12-31.
WITH open_charges AS (
    SELECT claimid, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS os,
           date_diff('day', CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END, DATE '2024-12-31') AS age
    FROM stg_claims_transactions
    WHERE upper(trim(type)) = 'CHARGE'
)
SELECT CASE WHEN age < 0 THEN 'FUTURE' WHEN age <= 30 THEN '0-30' WHEN age <= 60 THEN '31-60'
            WHEN age <= 90 THEN '61-90' WHEN age <= 180 THEN '91-180' ELSE '181+' END AS aging_bucket,
       CAST(count(*) AS BIGINT) AS open_lines, CAST(sum(os) AS DECIMAL(28, 2)) AS outstanding_total,
       CAST(count(DISTINCT claimid) AS BIGINT) AS distinct_claims
FROM open_charges
WHERE os > 0 AND age IS NOT NULL
GROUP BY 1
