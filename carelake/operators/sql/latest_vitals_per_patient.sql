-- Each patient's latest numeric result per observation code and unit.
WITH obs AS (
    SELECT patient, code, CASE WHEN upper(trim(units)) <> '' THEN upper(trim(units)) END AS unit,
           CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(date), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts,
           CASE WHEN upper(rtrim(type)) = 'NUMERIC' AND regexp_full_match(trim(value), '-?[0-9]+([.][0-9]+)?')
                THEN try_cast(trim(value) AS DECIMAL(18, 4)) END AS num
    FROM stg_observations
    WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL
)
SELECT patient AS patient_key, code AS observation_code, unit AS measurement_units,
       max({'ts': ts, 'num': num}).ts AS observed_at, max({'ts': ts, 'num': num}).num AS result
FROM obs WHERE num IS NOT NULL AND ts IS NOT NULL
GROUP BY patient, code, unit
