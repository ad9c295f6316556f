-- Each distinct raw collection method with its standardized label and ledger row count.
SELECT method AS raw_method,
       CASE WHEN method IS NULL OR trim(method) = '' THEN 'UNSPECIFIED / RECONCILING'
            ELSE upper(rtrim(method)) END AS method_label,
       CAST(count(*) AS BIGINT) AS line_count
FROM stg_claims_transactions
GROUP BY method
