-- Charge lines and charged amount per place of service and service day.
SELECT placeofservice AS facility_key, CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END AS service_day, CAST(count(*) AS BIGINT) AS charge_lines,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END), 0) AS DECIMAL(28, 2)) AS charged_amount
FROM stg_claims_transactions
WHERE upper(trim(type)) = 'CHARGE' AND CASE WHEN regexp_matches(trim(fromdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(fromdate), 1, 10) AS DATE) END IS NOT NULL
GROUP BY 1, 2
