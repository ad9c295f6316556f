-- Connected communities of clinicians linked by a referral on a claim.
WITH RECURSIVE edges AS (
    SELECT DISTINCT referringprovider AS src, providerid AS dst FROM stg_claims
    WHERE referringprovider IS NOT NULL AND providerid IS NOT NULL AND referringprovider <> providerid
    UNION
    SELECT DISTINCT providerid, referringprovider FROM stg_claims
    WHERE referringprovider IS NOT NULL AND providerid IS NOT NULL AND referringprovider <> providerid
), nodes AS (
    SELECT src AS node FROM edges UNION SELECT dst FROM edges
), reach(node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), comps AS (
    SELECT node, min(other) AS component_key FROM reach GROUP BY node
)
SELECT node AS provider_key, component_key,
       CAST(count(*) OVER (PARTITION BY component_key) AS BIGINT) AS component_size
FROM comps
