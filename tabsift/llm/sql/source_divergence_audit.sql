-- Gives every source a row for every kept term, which suits small tables only.
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS text
    FROM documents
),
uses AS (
    SELECT doc_id, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
),
kept AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 10
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, count(doc_id) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL
    UNION ALL
    SELECT lang, NULL, term, n FROM kept
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
compared AS (
    SELECT lang, a.source, b.source AS other, term, a.n > 0 AND a.p > b.p AS overused,
           (a.p - b.p) * (a.p - b.p) // (a.p + b.p) AS f
    FROM shares AS a JOIN shares AS b USING (lang, term)
    UNION ALL
    SELECT lang, a.source, b.source, NULL, false, 0 FROM sources AS a JOIN sources AS b USING (lang)
),
items AS (
    SELECT lang, source, 'pair' AS part, other AS item, sum(f)::BIGINT AS value
    FROM compared WHERE source != other GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, f::BIGINT FROM compared WHERE other IS NULL AND overused
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
