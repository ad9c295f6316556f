-- Visits, average and longest stay in hours per encounter class.
WITH rows_ AS (
    SELECT CASE WHEN lower(trim(encounterclass)) <> '' THEN lower(trim(encounterclass)) END AS cls,
           CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS s, CASE WHEN regexp_full_match(trim(stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(stop), 'Z'), 'T', ' ') AS TIMESTAMP) END AS e
    FROM stg_encounters
)
SELECT cls AS encounter_class, CAST(count(*) AS BIGINT) AS visits,
       avg(date_diff('second', s, e) / 3600.0) AS avg_stay_hours,
       max(date_diff('second', s, e) / 3600.0) AS max_stay_hours
FROM rows_ WHERE s IS NOT NULL AND e IS NOT NULL AND e >= s
GROUP BY cls
