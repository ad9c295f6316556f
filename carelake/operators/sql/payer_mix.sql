-- Insurers, members and revenue per ownership type.
WITH dim AS (
    SELECT DISTINCT id AS payer_key, name, ownership, CASE WHEN regexp_full_match(trim(revenue), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(revenue) AS DECIMAL(18, 2)) END AS revenue,
           CASE WHEN regexp_full_match(trim(unique_customers), '-?[0-9]+')
                THEN try_cast(trim(unique_customers) AS INTEGER) END AS members
    FROM stg_payers
)
SELECT CASE WHEN ownership IS NULL OR trim(ownership) = '' THEN 'UNKNOWN' ELSE upper(trim(ownership)) END
           AS ownership_type,
       CAST(count(DISTINCT payer_key) AS BIGINT) AS payers, CAST(sum(members) AS BIGINT) AS members,
       CAST(sum(revenue) AS DECIMAL(28, 2)) AS total_revenue
FROM dim GROUP BY 1
