"""DuckDB reference SQL over the source tables, used by tests to verify the row and sink queries."""

from rowmint.sources.tables import CELL_COLUMNS

_CELLS_ARRAY = f"[{', '.join(CELL_COLUMNS)}]"
_TOTAL_CHARS = f"sum(length(concat({', '.join(CELL_COLUMNS)})))::BIGINT AS total_chars"
_FLATTENED_CELLS = ", ".join(
    f"replace(replace({name}, chr(10), ' '), chr(13), '') AS {name}"
    for name in CELL_COLUMNS
)
_FLATTENED_DISTINCT_ROWS = f"(SELECT DISTINCT row_id, output_loc, made_at, {_FLATTENED_CELLS} FROM staged_rows)"

ROW_NUMBERS = "SELECT row_number() OVER () - 1 AS row_no FROM lineitem"

FLATTENED_ROWS = f"SELECT row_id, {_FLATTENED_CELLS} FROM staged_rows"

ROWS_WITHIN_BUDGET = """
SELECT * FROM staged_rows
QUALIFY 11 * count(*) OVER () <= 100000 OR row_number() OVER (ORDER BY row_id) <= round_even(100000 / 12, 0)
"""

XML_WRITABLE_ROWS = rf"""
SELECT * FROM ({FLATTENED_ROWS})
WHERE NOT regexp_matches(concat({", ".join(CELL_COLUMNS)}), '[\x00-\x08\x0b\x0c\x0e-\x1f\x{{fffe}}\x{{ffff}}]')
"""

CSV_LINES = f"""
SELECT row_id, row_id || ',' || array_to_string([
           CASE WHEN regexp_matches(cell, '[,"]') THEN '"' || replace(cell, '"', '""') || '"'
                ELSE coalesce(cell, '') END
           FOR cell IN {_CELLS_ARRAY}], ',') AS line
FROM ({FLATTENED_ROWS})
"""

ROWS_PER_FORMAT_AND_DAY = """
SELECT output_format, strftime(made_at, '%Y-%m-%d') AS made_on, count(*) AS rows_found,
       count(DISTINCT row_id) AS distinct_ids
FROM (SELECT *, unnest(['csv', 'json', 'xml', 'csv']) AS output_format FROM staged_rows)
GROUP BY ALL
"""

TEXTS_PER_FORMAT = """
SELECT 'csv' AS output_format, nullif(text, '') AS text FROM documents
UNION ALL
SELECT 'json', text FROM documents
"""

TOTALS_PER_FOLDER = f"""
SELECT output_loc, count(*) AS rows_written,
       sum(len([cell FOR cell IN {_CELLS_ARRAY} IF coalesce(cell, '') = '']))::BIGINT AS empty_cells, {_TOTAL_CHARS}
FROM {_FLATTENED_DISTINCT_ROWS}
GROUP BY output_loc
"""

TOTALS_PER_FOLDER_AND_DAY = f"""
SELECT output_loc, made_at::DATE AS made_on, count(*) AS rows_written,
       sum(len([cell FOR cell IN {_CELLS_ARRAY} IF cell IS NULL]))::BIGINT AS null_cells, {_TOTAL_CHARS}
FROM {_FLATTENED_DISTINCT_ROWS}
GROUP BY ALL
"""

NULL_CORRELATIONS = f"""
WITH flags AS (
    SELECT row_id, output_loc, unnest({list(CELL_COLUMNS)}) AS name, unnest({_CELLS_ARRAY}) IS NULL AS is_null
    FROM {_FLATTENED_DISTINCT_ROWS}
),
counts AS (
    SELECT a.output_loc, a.name AS column_a, b.name AS column_b, count(*) AS row_count,
           count(*) FILTER (a.is_null) AS nulls_a, count(*) FILTER (b.is_null) AS nulls_b,
           count(*) FILTER (a.is_null AND b.is_null) AS nulls_both
    FROM flags AS a JOIN flags AS b ON a.row_id = b.row_id AND a.name < b.name
    GROUP BY ALL
)
SELECT *, (row_count::HUGEINT * nulls_both - nulls_a::HUGEINT * nulls_b)
          / nullif(sqrt(nulls_a::DOUBLE * (row_count - nulls_a) * nulls_b * (row_count - nulls_b)), 0) AS phi
FROM counts
"""
