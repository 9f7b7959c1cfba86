"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

# Compare every n-gram of every benchmark item against each word position in each document.
BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
placed AS (
    SELECT side, id, len(words) AS n_words, unnest(range(1, len(words) + 1)) AS place,
        unnest([words[i:i + 9] FOR i IN range(1, len(words) + 1)]) AS ahead
    FROM split
),
windows AS (
    SELECT DISTINCT id::VARCHAR AS item_id, ahead AS words FROM placed
    WHERE side = 'item' AND len(ahead) = least(n_words, 10)
),
passages AS (
    SELECT id AS doc_id, place, ahead[1:size] AS words
    FROM placed JOIN (SELECT DISTINCT len(words) AS size FROM windows) ON size <= len(ahead)
    WHERE side = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(words))) AS word
        FROM passages JOIN windows USING (words)
    )
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON hits.doc_id = id
WHERE side = 'document'
"""

# Count the documents containing each normalised line across the whole corpus.
BOILERPLATE_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM (SELECT doc_id, unnest(lines) AS line, unnest(range(len(lines))) AS place FROM split)
),
judged AS (SELECT key, key != '' AND count(DISTINCT doc_id) >= 10 AS goes FROM keyed GROUP BY key)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM keyed JOIN judged USING (key)
GROUP BY doc_id
"""

# Build the dense group-term matrix, zeros included, and compare it cell by cell.
SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT doc_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
uses AS (SELECT doc_id, lang, source, unnest(terms) AS term FROM docs),
vocabulary AS (
    SELECT lang, term, count(*) AS n FROM uses GROUP BY ALL HAVING count(DISTINCT doc_id) >= 3
),
overall AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM vocabulary
),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, q, count(doc_id) AS n
    FROM sources JOIN overall USING (lang) LEFT JOIN uses USING (lang, source, term)
    GROUP BY ALL
),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counts
),
gaps AS (
    SELECT lang, own.source, other.source AS item,
        sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term)
    GROUP BY ALL
),
parts AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
        LEFT JOIN gaps USING (lang, source, item)
    WHERE source != item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM parts
QUALIFY part = 'pair' OR rank <= 200
"""
