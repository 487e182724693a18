"""DuckDB reference queries over the stored tables, used by the tests to validate the corpus queries.

If a corpus query also returns columns from a fitted model, its reference covers the leading model-independent columns.
"""

_split_words_sql = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')".format
_LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXT_STATISTICS = f"""
WITH split AS (
    SELECT doc_id, {_split_words_sql("coalesce(text, '')")} AS words,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF len({_split_words_sql("line")}) > 0] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS place,
           unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, len(words) - 3)]) AS spelling
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS words
    FROM (
        SELECT doc_id, unnest(range(place, place + 5)) AS covered
        FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, spelling) > 1)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(split.words) AS n_words, coalesce(length(array_to_string(split.words, '')), 0) AS word_chars,
       n_symbols, len(lines) - list_unique(lines)::BIGINT AS n_dup_lines, coalesce(repeats.words, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

DEDUPLICATED_TEXTS = f"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS line_no
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
),
ahead AS (
    SELECT doc_id, line_no, list(line) OVER three AS run, list(line_no) OVER three AS numbers,
           list(len({_split_words_sql("line")})) OVER three AS words
    FROM lines
    WHERE len({_split_words_sql("line")}) > 0
    WINDOW three AS (PARTITION BY doc_id ORDER BY line_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT doc_id, numbers[:width] AS numbers
    FROM (SELECT *, unnest(range(1, len(run) + 1)) AS width FROM ahead)
    WHERE width = 3 OR list_sum(words[:width]) >= 50
    QUALIFY row_number() OVER (PARTITION BY run[:width] ORDER BY doc_id, line_no) > 1
),
removed AS (SELECT DISTINCT doc_id, unnest(numbers) AS line_no, true AS goes FROM later),
cut AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (goes IS NULL), '') AS text,
           list(line_no::INT ORDER BY line_no) FILTER (goes) AS numbers
    FROM lines LEFT JOIN removed USING (doc_id, line_no)
    GROUP BY doc_id
)
SELECT doc_id, cut.text, coalesce(len(numbers), 0) AS n_removed_lines, coalesce(numbers, []) AS removed_lines
FROM documents LEFT JOIN cut USING (doc_id)
"""

ARCHIVED_PAYLOADS = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id != latest THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN latest END AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS latest FROM pages)
"""

# DuckDB has no CRC-32 function, so the held-out IDs are passed in through the `held_out_ids` variable.
WORD_UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, list_contains(getvariable('held_out_ids'), doc_id) AS held_out,
           unnest({_split_words_sql(_LOWER_TEXT)} || [' ']) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known,
       (SELECT sum(seen)::BIGINT FROM counts) AS train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (SELECT sum(seen) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

SIMILARITY_COMPONENTS = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[first:first + 4], ' ') FOR first IN range(1, greatest(2, len(words) - 3))])
               AS shingle
    FROM (SELECT doc_id, {_split_words_sql(_LOWER_TEXT)} AS words FROM documents)
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT one.doc_id AS source, other.doc_id AS target
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, links.target FROM reached JOIN links ON reached.target = links.source
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(target) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
GROUP BY doc_id
"""
