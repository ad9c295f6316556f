-- The 2,000 collocations of each language, stated over `documents` without any pruning.
WITH pieces AS (
    SELECT lang, row_number() OVER () AS p, regexp_extract_all(piece, '[^\x20\x09]+') AS w
    FROM (SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\x0A-\x0D]')) AS piece FROM documents)),
words AS (SELECT lang, p, unnest(w) AS w1, generate_subscripts(w, 1) AS i FROM pieces),
windows AS (
    SELECT lang, w1, lead(w1) OVER o AS w2, lead(w1, 2) OVER o AS w3, lead(w1, 3) OVER o AS w4
    FROM words WINDOW o AS (PARTITION BY p ORDER BY i)),
grams AS (
    SELECT lang, 1 AS size, w1 AS phrase FROM windows
    UNION ALL SELECT lang, 2, w1 || ' ' || w2 FROM windows WHERE w2 IS NOT NULL
    UNION ALL SELECT lang, 3, w1 || ' ' || w2 || ' ' || w3 FROM windows WHERE w3 IS NOT NULL
    UNION ALL SELECT lang, 4, w1 || ' ' || w2 || ' ' || w3 || ' ' || w4 FROM windows
        WHERE w4 IS NOT NULL),
f AS (SELECT lang, size, phrase, count(*) AS f FROM grams GROUP BY ALL HAVING count(*) >= 30),
totals AS (SELECT lang, count(*) AS n FROM grams WHERE size = 1 GROUP BY lang),
cuts AS (
    SELECT p.lang, p.phrase, p.size, p.f AS a, k.k, h.f AS l, t.f AS r,
        (2000000::HUGEINT * p.f) // (h.f + t.f) AS score
    FROM f p, range(1, 4) AS k(k), f h, f t
    WHERE k.k < p.size AND h.lang = p.lang AND t.lang = p.lang
        AND h.phrase = array_to_string(string_split(p.phrase, ' ')[1:k.k], ' ')
        AND t.phrase = array_to_string(string_split(p.phrase, ' ')[k.k + 1:], ' ')),
weakest AS (
    SELECT * FROM cuts
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
kept AS (
    SELECT * FROM weakest c
    WHERE NOT EXISTS (
        SELECT 1 FROM f q WHERE q.lang = c.lang AND q.size > c.size AND 100 * q.f >= 80 * c.a
            AND contains(' ' || q.phrase || ' ', ' ' || c.phrase || ' ')))
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM kept JOIN totals USING (lang)
QUALIFY rank <= 2000
