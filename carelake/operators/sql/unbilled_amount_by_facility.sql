-- Unbilled completed encounters and claim cost at risk per facility.
WITH unbilled AS (
    SELECT DISTINCT e.id, e.patient, e.organization, CASE WHEN regexp_full_match(trim(e.start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(e.start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS s, CASE WHEN regexp_full_match(trim(e.stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(e.stop), 'Z'), 'T', ' ') AS TIMESTAMP) END AS f,
           CASE WHEN regexp_full_match(trim(e.total_claim_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(e.total_claim_cost) AS DECIMAL(18, 2)) END AS amt
    FROM stg_encounters e
    WHERE e.id IS NOT NULL AND CASE WHEN regexp_full_match(trim(e.stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(e.stop), 'Z'), 'T', ' ') AS TIMESTAMP) END IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM stg_claims c WHERE c.appointmentid = e.id)
)
SELECT organization AS organization_key, CAST(count(*) AS BIGINT) AS unbilled_encounters,
       CAST(sum(amt) AS DECIMAL(28, 2)) AS amount_at_risk
FROM unbilled GROUP BY organization
