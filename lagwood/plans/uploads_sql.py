"""DuckDB reference queries for the jobs that process uploaded CSV files."""

from lagwood.plans.shared_sql import DECIMAL_PATTERN, PAIR_CTES, SIGNAL_CTES

_CELL_PATTERN = '"(?:[^"]|"")*"|[^,"][^,]*|'

_RECORDS_CTES = rf"""
file_lines AS (
    SELECT file_id, upload_id, kind, unnest(texts) AS line, generate_subscripts(texts, 1) - 1 AS no
    FROM (
        SELECT *, list_filter(
            regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
            lambda text: text <> '') AS texts
        FROM upload_files
    )
),
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CELL_PATTERN}),)*') THEN list_transform(
        regexp_extract_all(line || ',', '({_CELL_PATTERN}),', 1),
        lambda cell: if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell)) END AS fields
    FROM file_lines
),
headers AS (
    SELECT file_id, fields AS header, list_position(fields, 'Date') AS date_at,
        list_position(fields, if(kind = 'signal', 'Data', 'Price')) AS value_at
    FROM split_lines WHERE no = 0
),
body AS (
    SELECT *, fields IS NULL OR len(fields) > len(header) AS broken,
        list_transform(fields, lambda cell: if(cell IN (
            '', 'NA', 'N/A', 'n/a', '#N/A', 'NaN', 'nan', 'null', 'NULL', 'None'), NULL, cell)
        ) AS cells
    FROM split_lines JOIN headers USING (file_id) WHERE no > 0
),
judged AS (
    SELECT *,
        CASE WHEN date_at IS NULL OR value_at IS NULL THEN 'no_column'
             WHEN broken THEN 'bad_line'
             WHEN NOT regexp_full_match(cells[value_at], '{DECIMAL_PATTERN}') THEN 'bad_number'
             ELSE 'ok' END AS status
    FROM body
),
records AS (
    SELECT file_id, no AS record_no, upload_id, kind,
        CASE WHEN status IN ('ok', 'bad_number') THEN cells[date_at] END AS date_text,
        CASE WHEN status = 'ok' THEN cells[value_at]::DOUBLE END AS number, status,
        len(list_filter(header, lambda name, i: i NOT IN (date_at, value_at) AND cells[i] IS NULL))
            = 0 AS complete
    FROM judged
),
layouts (date_format, shape) AS (VALUES
    ('yyyy-MM-dd', '\d{{4}}-\d\d-\d\d'),
    ('yyyy-MM-dd HH:mm:ss', '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d'),
    ('yyyy/MM/dd', '\d{{4}}/\d\d/\d\d'),
    ('M/d/yyyy', '\d\d?/\d\d?/\d{{4}}')
),
fitted AS (
    SELECT dates.*, date_format AS own_format,
        first(date_format) OVER (PARTITION BY file_id ORDER BY record_no) AS date_format
    FROM (
        SELECT *, try_strptime(trim(date_text, ' '),
            ['%m/%d/%Y', '%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d']) AS own_ts
        FROM records WHERE date_text IS NOT NULL
    ) AS dates
    LEFT JOIN layouts ON year(own_ts) > 0 AND regexp_full_match(trim(date_text, ' '), shape)
),
dated AS (SELECT *, CASE WHEN own_format = date_format THEN own_ts END AS ts FROM fitted),
faults (upload_id, priority, reason) AS (
    SELECT upload_id, 1, 'no_signal_file' FROM upload_files GROUP BY 1 HAVING max(kind) = 'price'
    UNION SELECT upload_id, 2, 'no_price_file' FROM upload_files
        GROUP BY 1 HAVING min(kind) = 'signal'
    UNION SELECT upload_id, 3, 'bad_date' FROM dated WHERE ts IS NULL
    UNION SELECT upload_id, 3 + list_position(['no_column', 'bad_line', 'bad_number'], status),
        status FROM records WHERE status <> 'ok'
)"""

CSV_SCAN = f"""
WITH {_RECORDS_CTES}
SELECT file_id, record_no, upload_id, kind, date_text, number AS value, status FROM records"""

REFUSED_UPLOADS = f"""
WITH {_RECORDS_CTES}
SELECT upload_id, list(reason ORDER BY priority) AS reasons FROM faults GROUP BY upload_id"""

FEATURE_TABLE_FROM_CSV = f"""
WITH {_RECORDS_CTES},
accepted AS (FROM dated ANTI JOIN faults USING (upload_id)),
readings AS (
    SELECT upload_id AS series_id, record_no AS reading_id, ts, number AS data_value, complete
    FROM accepted WHERE kind = 'signal'
),
quotes AS (
    SELECT upload_id AS series_id, record_no AS quote_id, ts, number AS price, complete
    FROM accepted WHERE kind = 'price'
), {SIGNAL_CTES}, {PAIR_CTES}
SELECT series_id AS upload_id, clean.* EXCLUDE (series_id)
FROM clean JOIN pairs USING (series_id, row_idx)
JOIN readings USING (series_id, reading_id) JOIN quotes USING (series_id, quote_id)
WHERE readings.complete AND quotes.complete"""

CSV_FEED_IMPORT = f"""
WITH {_RECORDS_CTES},
extras AS (
    SELECT file_id, no AS record_no, header, cells,
        list_filter(range(1, len(header) + 1), lambda i: i NOT IN (date_at, value_at)) AS places
    FROM body
)
SELECT file_id, record_no, upload_id AS series_id, kind, ts, number AS value,
    list_transform(places, lambda i: header[i]) AS extra_names,
    list_transform(places, lambda i: cells[i]) AS extra_cells, complete AS extras_complete
FROM dated ANTI JOIN faults USING (upload_id) JOIN extras USING (file_id, record_no)"""

CSV_COLUMN_TYPES = rf"""
WITH {_RECORDS_CTES},
file_columns AS (
    SELECT file_id, generate_subscripts(header, 1) AS i, unnest(header) AS column_name FROM headers
)
SELECT file_id, (i - 1)::INT AS position, column_name,
    CASE WHEN count(cells[i]) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(cells[i], ' *[+-]?\d+ *')) THEN 'integer'
         WHEN bool_and(regexp_full_match(cells[i], '{DECIMAL_PATTERN}')) THEN 'float'
         WHEN bool_and(lower(trim(cells[i], ' ')) IN ('true', 'false')) THEN 'boolean'
         ELSE 'text' END AS inferred_type,
    count(cells[i]) AS n_values, count(no) - count(cells[i]) AS n_missing
FROM file_columns LEFT JOIN (FROM body WHERE NOT broken) USING (file_id)
GROUP BY file_id, i, column_name"""

CSV_DATE_FORMATS = f"""
WITH {_RECORDS_CTES}
SELECT file_id, min(date_format) AS date_format, count(date_text) AS n_dates,
    count(date_text) - count(ts) AS n_bad, min(ts) AS first_ts, max(ts) AS last_ts
FROM upload_files LEFT JOIN dated USING (file_id) GROUP BY file_id"""
