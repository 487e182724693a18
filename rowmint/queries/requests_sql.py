"""DuckDB reference SQL over the source tables, used by tests to verify the request queries."""

from rowmint.queries.specs_sql import WITH_STORED_SPECS

_WITH_OUTCOMES = f"""{WITH_STORED_SPECS},
outcomes AS (
    SELECT request_id, called_from, output_format, column_count, names, num_rows,
           CASE WHEN called_from != 'LAMBDA' AND coalesce(output_loc, '') = '' THEN '.' ELSE output_loc END AS folder,
           CASE WHEN coalesce(calls.config_file, '') NOT ILIKE '%.json' THEN 'config'
                WHEN called_from = 'LAMBDA'
                     AND (calls.config_file LIKE 's3://%' AND output_loc LIKE 's3://%') IS NOT TRUE THEN 'location'
                WHEN checked.config_file IS NULL THEN 'missing'
                WHEN failed_check IS NOT NULL THEN 'spec'
                WHEN output_loc LIKE 's3://%' AND output_loc NOT LIKE 's3://%/%' THEN 'bucket'
           END AS failure,
           CASE WHEN failure IS NULL THEN 200 ELSE 500 END AS status,
           CASE WHEN failure IS NULL THEN granted ELSE 0 END AS rows_written
    FROM (SELECT DISTINCT * FROM job_requests) AS calls
    LEFT JOIN checked ON calls.config_file = checked.config_file
)"""

REQUEST_LOCATIONS = """
SELECT DISTINCT request_id,
       coalesce(config_file ILIKE '%.json', false)
           AND (config_bucket IS NULL OR config_key IS NOT NULL)
           AND (output_bucket IS NULL OR output_key IS NOT NULL)
           AND (called_from != 'LAMBDA' OR config_bucket IS NOT NULL AND output_bucket IS NOT NULL) AS accepted,
       config_bucket, config_key, output_bucket, output_key
FROM (
    SELECT *,
           CASE WHEN config_file LIKE 's3://%' THEN split_part(config_file, '/', 3) END AS config_bucket,
           CASE WHEN config_file LIKE 's3://%/%' THEN substr(config_file, length(config_bucket) + 7) END AS config_key,
           CASE WHEN output_loc LIKE 's3://%' THEN split_part(output_loc, '/', 3) END AS output_bucket,
           CASE WHEN output_loc LIKE 's3://%/%' THEN substr(output_loc, length(output_bucket) + 7) END AS output_key
    FROM job_requests
)
"""

FOLDER_LOAD = f"""{_WITH_OUTCOMES}
SELECT folder, count(*) AS runs, sum(rows_written)::BIGINT AS total_rows,
       sum(rows_written * column_count)::BIGINT AS total_cells,
       count(DISTINCT output_format)::INT AS formats, count(DISTINCT names) AS schemas
FROM outcomes
WHERE failure IS NULL
GROUP BY folder
"""

UNSUPPORTED_METHODS = f"""{WITH_STORED_SPECS},
named AS (
    SELECT config_file, unnest(methods) AS method_name, unnest(range(len(methods))) AS place
    FROM checked
    WHERE failed_check = 'method'
)
SELECT method_name, CASE WHEN result_type IS NULL THEN 'unknown' ELSE 'not_string' END AS reason,
       count(DISTINCT (config_file, place)) AS column_count, count(DISTINCT config_file) AS spec_count,
       count(DISTINCT request_id) AS request_count
FROM named LEFT JOIN method_catalog USING (method_name) LEFT JOIN job_requests USING (config_file)
WHERE result_type IS DISTINCT FROM 'string'
GROUP BY ALL
"""

HOSTED_OUTCOMES = f"""{_WITH_OUTCOMES}
SELECT request_id, status, failure, CASE WHEN failure IS NULL THEN output_format END AS output_format, rows_written
FROM outcomes
WHERE called_from = 'LAMBDA'
"""

CONSOLE_OUTCOMES = f"""{_WITH_OUTCOMES}
SELECT request_id, folder, status, failure, rows_written FROM outcomes WHERE called_from != 'LAMBDA'
"""

REQUEST_STATUSES = (
    f"{_WITH_OUTCOMES} SELECT request_id, status, rows_written FROM outcomes"
)

FILES_PER_REQUEST = f"""{_WITH_OUTCOMES}
SELECT request_id, status, (status = 200)::INT AS files_found, rows_written AS rows_found FROM outcomes
"""

RETRIED_UPLOADS = f"""{_WITH_OUTCOMES}
SELECT request_id, CASE WHEN first_failure IS NULL THEN 200 ELSE 500 END AS first_status, first_failure,
       status AS final_status, (status = 200)::INT AS files_found, rows_asked,
       rows_asked::HUGEINT * column_count > 100000 AS reduced,
       CASE WHEN failure IS NULL THEN rows_written END AS rows_found
FROM (
    SELECT *, CASE WHEN failure IS NULL THEN num_rows END AS rows_asked,
           CASE WHEN failure IS NOT NULL THEN 'request' WHEN split_part(folder, '/', 3) < 'm' THEN 'write'
           END AS first_failure
    FROM outcomes
    WHERE called_from = 'LAMBDA'
)
"""
