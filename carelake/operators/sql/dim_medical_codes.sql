-- One row per (code, code type) with the smallest description, lower-cased text compared first.
WITH codes AS (
    SELECT code, 'DIAGNOSIS' AS code_type, description FROM stg_conditions WHERE code IS NOT NULL
    UNION ALL SELECT code, 'PROCEDURE', description FROM stg_procedures WHERE code IS NOT NULL
    UNION ALL SELECT code, 'MEDICATION', description FROM stg_medications WHERE code IS NOT NULL
    UNION ALL SELECT code, 'VACCINE', description FROM stg_immunizations WHERE code IS NOT NULL
)
SELECT code AS code_key, code_type,
       min(CASE WHEN description IS NOT NULL THEN {'k': lower(description), 'd': description} END).d
           AS code_description
FROM codes GROUP BY code, code_type
