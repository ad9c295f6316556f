-- Readmissions measured from the latest earlier discharge of the same patient.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts, CASE WHEN regexp_full_match(trim(stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(stop), 'Z'), 'T', ' ') AS TIMESTAMP) END AS stop_ts
    FROM stg_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT ts, max(stop_ts) OVER (PARTITION BY patient ORDER BY ts, id, stop_ts NULLS FIRST
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
    FROM visits WHERE ts IS NOT NULL
), totals AS (
    SELECT count(*) AS n, count(prior) AS with_prior,
           sum(CASE WHEN prior IS NOT NULL AND ts >= prior
                         AND date_diff('day', CAST(prior AS DATE), CAST(ts AS DATE)) <= 30
                    THEN 1 ELSE 0 END) AS r
    FROM ordered
)
SELECT CAST(n AS BIGINT) AS total_encounters,
       CASE WHEN with_prior > 0 THEN CAST(r AS BIGINT) END AS total_readmissions,
       CASE WHEN with_prior > 0 THEN
           CAST(CAST((20000 * r + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS readmission_rate_pct
FROM totals
