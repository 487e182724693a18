"""DuckDB reference SQL over the source tables, used by tests to verify the spec queries."""


def _last_json_value(json_expr: str, key: str) -> str:
    """Build SQL that extracts `key` from a JSON object, taking the last value if the key is duplicated."""
    return f"list_reverse(json_extract({json_expr}, '$.*'))[list_position(list_reverse(json_keys({json_expr})), '{key}')]"


_NAME = _last_json_value("c", "column_name")
_METHOD = _last_json_value("c", "faker_method")

_VALIDATED_SPECS_CTES = rf"""
objects AS (
    SELECT config_file,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
                    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}}]|nan|inf')
                THEN body::JSON END AS document
    FROM bodies
),
settings AS (
    SELECT *,
           {_last_json_value("document", "num_rows")}::VARCHAR AS rows_text,
           CASE WHEN regexp_full_match(rows_text, '[0-9]+') THEN try_cast(rows_text AS BIGINT) END AS num_rows,
           coalesce({_last_json_value("document", "locale")} ->> '$', 'en_US') AS locale,
           CASE WHEN NOT list_contains(json_keys(document), 'output_format') THEN 'csv'
                ELSE lower({_last_json_value("document", "output_format")} ->> '$') END AS output_format,
           json_extract({_last_json_value("document", "columns")}, '$[*]') AS listed
    FROM objects
),
unpacked AS (
    SELECT *,
           len(listed)::INT AS column_count,
           [{_NAME} ->> '$' FOR c IN listed IF json_type({_NAME}) = 'VARCHAR'] AS names,
           [{_METHOD} ->> '$' FOR c IN listed IF json_type({_METHOD}) = 'VARCHAR'] AS methods
    FROM settings
),
checked AS (
    SELECT *,
           CASE WHEN document IS NULL THEN 'json'
                WHEN coalesce(num_rows, 0) = 0 THEN 'num_rows'
                WHEN coalesce(column_count, 0) = 0 OR least(len(names), len(methods)) < column_count THEN 'columns'
                WHEN coalesce(output_format, '') NOT IN ('csv', 'json', 'xml') THEN 'output_format'
                WHEN locale NOT IN (SELECT locale FROM locale_words) THEN 'locale'
                WHEN NOT list_has_all(
                    (SELECT list(method_name) FROM method_catalog WHERE result_type = 'string'), methods) THEN 'method'
           END AS failed_check,
           num_rows::HUGEINT * column_count > 100000 AS reduced,
           CASE WHEN reduced THEN round_even(100000 / (column_count + 1), 0)::BIGINT ELSE num_rows END AS granted
    FROM unpacked
)"""

WITH_STORED_SPECS = (
    f"WITH bodies AS (SELECT * FROM spec_files), {_VALIDATED_SPECS_CTES}"
)

_WITH_LATEST_SPECS = f"""
WITH bodies AS (
    SELECT * FROM (
        SELECT config_file, modified_at, NULL::BIGINT AS upload_id, false AS deleted, body FROM spec_files
        UNION ALL
        SELECT config_file, uploaded_at, upload_id, deleted, body FROM spec_uploads
    )
    QUALIFY row_number() OVER (PARTITION BY config_file ORDER BY modified_at DESC, upload_id DESC NULLS LAST) = 1
), {_VALIDATED_SPECS_CTES}"""

SPEC_VALIDATION_RESULTS = f"""{WITH_STORED_SPECS}
SELECT spec_id, checked.failed_check, valid.num_rows, valid.locale, valid.output_format, valid.column_count
FROM spec_files
JOIN checked USING (config_file)
LEFT JOIN (SELECT * FROM checked WHERE failed_check IS NULL) AS valid USING (config_file)
"""

ROW_BUDGETS = f"""{WITH_STORED_SPECS}
SELECT spec_id, column_count, num_rows AS rows_asked, reduced, granted AS rows_granted,
       granted * column_count AS cells_granted
FROM spec_files JOIN checked USING (config_file)
WHERE failed_check IS NULL
"""

REFRESHED_SPECS = f"""{_WITH_LATEST_SPECS}
SELECT config_file,
       CASE WHEN deleted THEN 'deleted'
            WHEN spec_id IS NULL THEN 'added'
            WHEN bodies.body IS NOT DISTINCT FROM spec_files.body THEN 'kept'
            ELSE 'changed' END AS state,
       bodies.modified_at,
       CASE WHEN state IN ('added', 'changed') AND failed_check IS NULL THEN granted ELSE 0 END AS rows_generated
FROM bodies JOIN checked USING (config_file) LEFT JOIN spec_files USING (config_file)
WHERE spec_id IS NOT NULL OR NOT deleted
"""

CURRENT_SPECS = f"""{_WITH_LATEST_SPECS}
SELECT config_file, modified_at, upload_id, body, failed_check IS NULL AS valid
FROM bodies JOIN checked USING (config_file)
WHERE NOT deleted
"""
