-- The ten (city, state) pairs with the most distinct patients.
WITH pairs AS (
    SELECT upper(trim(city)) AS city, upper(trim(state)) AS state, count(DISTINCT id) AS patients
    FROM stg_patients
    WHERE trim(city) <> '' AND trim(state) <> ''
    GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY patients DESC, city, state) AS INTEGER) AS rank,
       city, state, CAST(patients AS BIGINT) AS patients
FROM pairs
ORDER BY patients DESC, city, state
LIMIT 10
