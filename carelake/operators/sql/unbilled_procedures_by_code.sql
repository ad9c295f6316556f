-- Unbilled procedures and base cost at risk per procedure code.
WITH unbilled AS (
    SELECT DISTINCT p.encounter AS encounter_id, p.patient AS patient_key, p.code AS procedure_code,
           CASE WHEN regexp_full_match(trim(p.start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(p.start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS procedure_start, CASE WHEN regexp_full_match(trim(p.base_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(p.base_cost) AS DECIMAL(18, 2)) END AS base_cost
    FROM stg_procedures p
    WHERE p.encounter IN (SELECT id FROM stg_encounters WHERE CASE WHEN regexp_full_match(trim(stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(stop), 'Z'), 'T', ' ') AS TIMESTAMP) END IS NOT NULL AND id IS NOT NULL)
      AND NOT EXISTS (SELECT 1 FROM stg_claims_transactions t
                      WHERE upper(trim(t.type)) = 'CHARGE'
                        AND t.appointmentid = p.encounter AND t.procedure = p.code)
)
SELECT procedure_code, CAST(count(*) AS BIGINT) AS unbilled_procedures,
       CAST(count(DISTINCT encounter_id) AS BIGINT) AS encounters,
       CAST(sum(base_cost) AS DECIMAL(28, 2)) AS cost_at_risk
FROM unbilled GROUP BY procedure_code
ORDER BY cost_at_risk DESC NULLS LAST, procedure_code
