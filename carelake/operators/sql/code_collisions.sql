-- Codes that occur under two or more code types.
WITH codes AS (
    SELECT DISTINCT code, 'DIAGNOSIS' AS code_type FROM stg_conditions WHERE code IS NOT NULL
    UNION SELECT code, 'PROCEDURE' FROM stg_procedures WHERE code IS NOT NULL
    UNION SELECT code, 'MEDICATION' FROM stg_medications WHERE code IS NOT NULL
    UNION SELECT code, 'VACCINE' FROM stg_immunizations WHERE code IS NOT NULL
)
SELECT code AS code_key, string_agg(code_type, ', ' ORDER BY code_type) AS code_types,
       CAST(count(*) AS INTEGER) AS type_count
FROM codes GROUP BY code HAVING count(*) >= 2
