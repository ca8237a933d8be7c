"""DuckDB queries for the corpus jobs that can be expressed in SQL."""

EXACT_DUPLICATES = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = max(doc_id) OVER equal AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW equal AS (PARTITION BY content)
"""

JACCARD_CLASSES = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ngrams AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER onward, lead(word, 2) OVER onward, lead(word, 3) OVER onward,
        lead(word, 4) OVER onward
    ) AS ngram
    FROM places
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM ngrams
), links AS (
    SELECT a.doc_id, b.doc_id AS partner
    FROM sized a JOIN sized b ON a.ngram = b.ngram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.partner, reached.other FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links,
    min(other) AS class_id, doc_id = min(other) AS kept
FROM reached
GROUP BY doc_id
"""

SOURCE_DIVERGENCE = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term FROM tokens GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), counts AS (
    SELECT lang, source, term, count(doc)::HUGEINT AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN tokens USING (lang, source, term)
    GROUP BY ALL
), shares AS (
    SELECT lang, source, term, n,
        1 + 1000000000 * (n + 5) // sum(n + 5) OVER own AS p,
        1 + 1000000000 * (sum(n) OVER (PARTITION BY lang, term) + 5)
            // (sum(n) OVER (PARTITION BY lang) + 5 * count(*) OVER own) AS q
    FROM counts
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
    FROM shares a JOIN shares b USING (lang, term)
    GROUP BY ALL
), items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN sources AS partners(lang, item) USING (lang) LEFT JOIN distances USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

PHRASE_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]'
    )), '[^\x20\x09]+') AS words
    FROM documents
), totals AS (
    SELECT lang, sum(len(words)) AS n FROM pieces GROUP BY lang
), starts AS (
    SELECT lang, unnest([words[place:place + 4] FOR place IN range(1, len(words) + 1)]) AS onward FROM pieces
), frequent AS (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, count(*) AS f
    FROM (SELECT lang, unnest([onward[1:size] FOR size IN range(1, len(onward) + 1)]) AS words FROM starts)
    GROUP BY lang, words
    HAVING count(*) >= 100
), cuts AS (
    SELECT *, unnest(range(1, len(words))) AS cut FROM frequent
), scored AS (
    SELECT cuts.lang, cuts.phrase, cuts.f AS a, head.f AS l, tail.f AS r, n::BIGINT AS n,
        (1000 * n * cuts.f // (head.f::HUGEINT * tail.f))::BIGINT AS score
    FROM cuts
    JOIN totals USING (lang)
    JOIN frequent head ON head.lang = cuts.lang AND head.words = cuts.words[1:cut]
    JOIN frequent tail ON tail.lang = cuts.lang AND tail.words = cuts.words[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
WHERE NOT EXISTS (
    FROM frequent longer
    WHERE longer.lang = scored.lang AND longer.f >= a AND longer.phrase <> scored.phrase
        AND contains(' ' || longer.phrase || ' ', ' ' || scored.phrase || ' ')
)
QUALIFY rank <= 2000
"""
