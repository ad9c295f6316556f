-- Prescription cost and insurer-covered share per payer.
WITH per AS (
    SELECT payer, count(*) AS n, coalesce(sum(CASE WHEN regexp_full_match(trim(totalcost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(totalcost) AS DECIMAL(18, 2)) END), 0) AS cost,
           coalesce(sum(CASE WHEN regexp_full_match(trim(payer_coverage), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(payer_coverage) AS DECIMAL(18, 2)) END), 0) AS covered
    FROM stg_medications GROUP BY payer
), names AS (SELECT id, min(name) AS name FROM stg_payers GROUP BY id)
SELECT per.payer AS payer_key, names.name AS payer_name, CAST(n AS BIGINT) AS prescriptions,
       CAST(cost AS DECIMAL(28, 2)) AS total_cost, CAST(covered AS DECIMAL(28, 2)) AS covered,
       CASE WHEN cost <> 0 THEN CAST(CAST(sign(CAST(covered * 100 AS HUGEINT)) * sign(CAST(cost * 100 AS HUGEINT)) * ((20000 * abs(CAST(covered * 100 AS HUGEINT)) + abs(CAST(cost * 100 AS HUGEINT))) // (2 * abs(CAST(cost * 100 AS HUGEINT)))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) END AS coverage_pct
FROM per LEFT JOIN names ON names.id = per.payer
