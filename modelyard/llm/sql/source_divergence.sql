WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS MATERIALIZED (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 10
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
), in_source AS (
    SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts
), in_language AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 2) // sum(sum(n) + 2) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), distances AS (
    SELECT one.lang, one.source, other.source AS item,
        sum((one.p - other.p) * (one.p - other.p) // (one.p + other.p)) AS value
    FROM in_source one JOIN in_source other USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN (SELECT DISTINCT lang, source AS item FROM docs) USING (lang)
    LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q)
    FROM in_source JOIN in_language USING (lang, term)
    WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY findings.value DESC, item)::INT AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 10
