-- Observation rows, patients and numeric results per measurement unit.
WITH obs AS (
    SELECT patient, upper(trim(units)) AS unit,
           CASE WHEN upper(rtrim(type)) = 'NUMERIC'
                     AND regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS num
    FROM stg_observations
    WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
), grouped AS (
    SELECT unit, count(*) AS n, count(DISTINCT patient) AS patients, count(num) AS k,
           min(num) AS lo, max(num) AS hi, CAST(sum(num) * 10000 AS HUGEINT) AS units
    FROM obs WHERE unit <> '' GROUP BY unit
)
SELECT unit AS measurement_units, CAST(n AS BIGINT) AS observations,
       CAST(patients AS BIGINT) AS distinct_patients, CAST(k AS BIGINT) AS numeric_observations,
       lo AS min_result,
       CASE WHEN k > 0 THEN CAST(CAST(sign(units) * ((2 * abs(units) * 10000 + k) // (2 * k))
                                      AS DECIMAL(38, 0)) * 0.00000001 AS DECIMAL(22, 8)) END AS avg_result,
       hi AS max_result
FROM grouped
