"""Line deduplication: remove repeated runs of lines, detected by winnowing (Schleimer et al., 2003).

A *window* is the shortest run starting at a given line that meets the minimum line count or word count. The line
with the minimum hash in a window is its fingerprint. Identical runs select identical fingerprints, so using them
as the join key finds every repeated window. Each match is then extended: left to the start of a window that
selected it, and right one line at a time. Overlapping duplicate extensions merge into runs of any length.

Occurrences are never compared pairwise. Each extension is compared with its earliest occurrence, found by
aggregation, so even a passage shared by a third of the corpus costs one row per occurrence. All steps are Spark SQL
expressions, and only hashes and positions are shuffled before the last one. Both sides of the intermediate joins
grow with the corpus, so they use sort-merge joins and are never broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import RowmintError
from rowmint.llm.frames import MAX_BROADCAST_ROWS, materialize
from rowmint.llm.words import WORD_PATTERN

_ADDED_COLUMNS = ("n_removed_lines", "removed_lines")


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 3, min_words: int = 50
) -> DataFrame:
    """Remove repeated runs of lines from `text`, adding `n_removed_lines` and `removed_lines` (zero-based).

    A run of consecutive lines is removed if it has at least `min_lines` lines or `min_words` words and an identical
    run starts earlier, either in a document with a smaller id or in the same document. The first occurrence of
    every line is therefore kept. Lines are split on LF and matched exactly, using 128 bits of hash. Lines with no
    words are ignored when matching and never removed.

    All rows and columns are preserved, except that the two added columns replace any of the same name. Null and
    empty texts are unchanged. Null ids sort first. Rows with the same id and text count as one document and get the
    same result; different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if min_lines < 1 or min_words < 1:
        raise RowmintError("min_lines and min_words must be at least 1")
    keyed = docs.select(
        F.struct("*").alias("row"),
        "doc_id",
        "text",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = materialize(
        _compute_fingerprints(keyed, min_lines, min_words), "line-fingerprints"
    )
    duplicates = materialize(
        _find_duplicate_lines(_extend_matches(fingerprints, min_lines)),
        "repeated-lines",
    )

    if (duplicates.agg(F.sum(F.size("removed"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        duplicates = F.broadcast(duplicates)
    join_condition = F.expr("doc_id <=> repeat_id AND text_hash = repeat_hash")
    # A set difference on line numbers keeps removal linear in the text length, unlike a per-line lookup.
    remaining_text_sql = """transform(array(split(text, '\\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed), no -> lines[no]), '\\n'))[0]"""
    deduped_text = F.expr(f"IF(removed IS NULL, text, {remaining_text_sql})")
    removed_lines = F.coalesce("removed", F.array())
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _ADDED_COLUMNS
    ]
    return keyed.join(duplicates, join_condition, "left").select(
        *(
            (deduped_text if name.lower() == "text" else F.col("row")[name]).alias(name)
            for name in passthrough_cols
        ),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        removed_lines.alias("removed_lines"),
    )


def _compute_fingerprints(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Return one row per selected line: its hash, context lines (`around`) and windows within them (`reaches`)."""
    lines_sql = f"""filter(
        transform(split(text, '\\n'), (line, no) -> named_struct(
            'no', no, 'hash', xxhash64(line), 'proof', xxhash64(1, line),
            'words', regexp_count(line, r'{WORD_PATTERN}'))),
        line -> line.words > 0)"""
    widths_sql = f"""transform(lines, (line, at) -> get(filter(
        sequence(1, least({min_lines}, size(lines) - at)),
        width -> width = {min_lines}
            OR aggregate(slice(lines, at + 1, width), 0L, (sum, next) -> sum + next.words) >= {min_words}), 0))"""
    windows_sql = f"""transform({widths_sql}, (width, start) -> named_struct(
        'start', start, 'width', width,
        'selects', start + array_min(transform(slice(lines, start + 1, width), (line, at) -> (line.hash, at))).at))"""
    start_sql = f"greatest(0, at - {min_lines - 1})"
    selections_sql = f"""transform(windows, (own, at) -> named_struct(
        'fingerprint', lines[at].hash,
        'around', transform(slice(lines, {start_sql} + 1, at - {start_sql} + {min_lines}), line -> (line.no, line.proof)),
        'reaches', transform(
            filter(slice(windows, {start_sql} + 1, at - {start_sql} + 1), window -> window.selects = at),
            window -> named_struct('start', window.start - {start_sql}, 'width', window.width))))"""
    return (
        docs.selectExpr("doc_id", "text_hash", f"{lines_sql} AS lines")
        .selectExpr("*", f"{windows_sql} AS windows")
        .selectExpr(
            "doc_id",
            "text_hash",
            f"inline(filter({selections_sql}, line -> size(line.reaches) > 0))",
        )
    )


def _extend_matches(fingerprints: DataFrame, min_lines: int) -> DataFrame:
    """Extend each repeated fingerprint in both directions and return each extension's `content` hash and `lines`."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter("count > 1")
        .select("fingerprint")
    )
    runs_sql = f"""array_distinct(flatten(transform(reaches, reach -> transform(
        sequence(reach.width, {min_lines}), width -> slice(around, reach.start + 1, width)))))"""
    extensions = (
        fingerprints.join(
            materialize(duplicate_keys, "line-matches").hint("merge"),
            "fingerprint",
            "left_semi",
        )
        .selectExpr("*", f"explode({runs_sql}) AS run")
        .selectExpr(
            "doc_id",
            "text_hash",
            "fingerprint",
            "xxhash64(run.proof) AS content",
            "run.no AS lines",
        )
    )
    return materialize(extensions, "line-extensions")


def _find_duplicate_lines(extensions: DataFrame) -> DataFrame:
    """Return, per document, the sorted line numbers of all extensions that duplicate an earlier one."""
    occurrences = extensions.selectExpr(
        "*", "struct(doc_id, text_hash, lines[0] AS line) AS place"
    )
    earliest = occurrences.groupBy("fingerprint", "content").agg(
        F.min("place").alias("earliest"), F.count("*").alias("n")
    )
    # Materialize first: Spark only splits a skewed join key if no aggregation shares the join's shuffle.
    repeated = materialize(earliest.filter("n > 1").drop("n"), "line-origins")
    return (
        occurrences.join(repeated.hint("merge"), ["fingerprint", "content"])
        .filter("place > earliest")
        .selectExpr(
            "doc_id AS repeat_id", "text_hash AS repeat_hash", "explode(lines) AS no"
        )
        .groupBy("repeat_id", "repeat_hash")
        .agg(F.sort_array(F.collect_set("no")).alias("removed"))
    )
