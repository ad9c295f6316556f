-- Monthly count, minimum, mean and maximum of numeric results per observation code and unit.
WITH obs AS (
    SELECT code, CASE WHEN upper(trim(units)) <> '' THEN upper(trim(units)) END AS unit,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts,
           CASE WHEN upper(rtrim(type)) = 'NUMERIC' AND regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS num
    FROM stg_observations
    WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
), grouped AS (
    SELECT code, unit, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS k,
           min(num) AS lo, max(num) AS hi, CAST(sum(num) * 10000 AS HUGEINT) AS units
    FROM obs WHERE num IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT code AS observation_code, unit AS measurement_units, month, CAST(k AS BIGINT) AS results,
       lo AS min_result,
       CAST(CAST(sign(units) * ((2 * abs(units) * 10000 + k) // (2 * k)) AS DECIMAL(38, 0))
            * 0.00000001 AS DECIMAL(22, 8)) AS avg_result,
       hi AS max_result
FROM grouped
