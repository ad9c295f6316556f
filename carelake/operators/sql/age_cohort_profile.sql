-- Patients per age band and five-year birth cohort.
WITH per AS (
    SELECT id, min(CASE WHEN regexp_matches(trim(birthdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(birthdate), 1, 10) AS DATE) END) AS b, min(CASE WHEN regexp_matches(trim(deathdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(deathdate), 1, 10) AS DATE) END) AS d FROM stg_patients GROUP BY id
), aged AS (
    SELECT id, b, least(coalesce(d, DATE '2024-12-31'), DATE '2024-12-31') AS until FROM per
), years AS (
    SELECT id, b, CAST(year(until) - year(b)
        - CASE WHEN month(until) < month(b) OR (month(until) = month(b) AND day(until) < day(b))
               THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM aged
)
SELECT CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age <= 17 THEN '0-17'
            WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64'
            ELSE '65+' END AS age_group,
       CASE WHEN b IS NULL THEN 'Unknown'
            ELSE CAST(CAST(floor(year(b) / 5) * 5 AS INTEGER) AS VARCHAR) || '-'
                 || CAST(CAST(floor(year(b) / 5) * 5 + 4 AS INTEGER) AS VARCHAR) END AS birth_cohort,
       CAST(count(*) AS BIGINT) AS patients
FROM years GROUP BY 1, 2
