-- Observation codes recorded in two or more measurement units, with rows per unit.
WITH obs AS (
    SELECT code, upper(trim(units)) AS unit
    FROM stg_observations
    WHERE encounter IS NOT NULL AND patient IS NOT NULL AND code IS NOT NULL AND trim(units) <> ''
), per AS (SELECT code, unit, count(*) AS n FROM obs GROUP BY code, unit)
SELECT code AS observation_code, unit AS measurement_units, CAST(n AS BIGINT) AS observations
FROM per WHERE code IN (SELECT code FROM per GROUP BY code HAVING count(*) >= 2)
