"""DuckDB reference SQL for the ingestion queries."""

from orelake.schemas import EVENT_FIELDS, ORDER_FIELDS

# Split each landing file into numbered lines, then into fields using its source's delimiter.
CSV_LINES = r"""
file_lines AS (
    SELECT file_path, folder, landed_at, regexp_replace(unnest(lines), '\r$', '') AS line,
        generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, string_split(regexp_replace(body, '^\x{FEFF}', ''), chr(10)) AS lines
        FROM landing_files)),
csv_lines AS (
    SELECT file_path, folder, landed_at,
        line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
        list_transform(
            regexp_extract_all(
                sep || line,
                regexp_escape(sep) || '((?:"(?:[^"]|"")*"?)?[^' || regexp_escape(sep) || ']*)', 1),
            lambda f: replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')
                || regexp_replace(f, '^"(?:[^"]|"")*"?', '')) AS fields
    FROM file_lines JOIN separators USING (folder)
    WHERE trim(line, ' ') <> ''),
csv_records AS (
    SELECT d.*, list_transform(h.fields, lambda name: lower(name)) AS names,
        len(d.fields) <> len(h.fields) AS is_corrupt
    FROM csv_lines d JOIN csv_lines h ON h.file_path = d.file_path AND h.is_header
    WHERE NOT d.is_header)"""

REGISTERED_SEPARATORS = """
separators AS (
    SELECT folder, coalesce(nullif(field_separator, ''), ',') AS sep
    FROM source_registry WHERE source_format = 'csv')"""
_ORDER_LINES = f"separators AS (SELECT 'orders' AS folder, ',' AS sep), {CSV_LINES}"

_JSON_DOCUMENTS = r"""
json_documents AS (
    SELECT file_path, folder, landed_at, unnest(CASE
        WHEN kind = 'OBJECT' THEN [document]
        WHEN kind = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
            THEN json_extract(document, '$[*]')
        ELSE [NULL] END) AS record
    FROM (
        SELECT *, try_cast(text AS JSON) AS document, json_type(document) AS kind
        FROM (SELECT *, regexp_replace(body, '^[\x{FEFF} \t\r\n]*', '') AS text FROM landing_files)
        WHERE text <> ''))"""

_JSON_LINES = r"""
json_lines AS (
    SELECT *, CASE WHEN json_type(try_cast(line AS JSON)) = 'OBJECT'
        THEN try_cast(line AS JSON) END AS record
    FROM file_lines WHERE NOT regexp_full_match(line, '[ \t\r]*'))"""

_ORDER_FIELDS = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in ORDER_FIELDS
)
_EVENT_FIELDS = ", ".join(f"record ->> '{name}' AS {name}" for name in EVENT_FIELDS)

LANDED_ORDERS = f"""
WITH {_ORDER_LINES}
SELECT {_ORDER_FIELDS}, is_corrupt, file_path AS source_file, 'bronze' AS layer FROM csv_records"""

LANDED_EVENTS = f"""
WITH {_JSON_DOCUMENTS}
SELECT {_EVENT_FIELDS}, record IS NULL AS is_corrupt, file_path AS source_file, 'bronze' AS layer
FROM json_documents WHERE folder = 'events'"""

LANDED_APP_EVENTS = f"""
WITH {_ORDER_LINES}, {_JSON_LINES}
SELECT {_EVENT_FIELDS}, record ->> '$.device.os' AS device_os,
    record ->> '$.device.app_version' AS app_version, record IS NULL AS is_corrupt,
    CASE WHEN record IS NULL THEN line END AS corrupt_text, file_path AS source_file
FROM json_lines WHERE folder = 'app_events'"""

REGISTERED_LOADS = f"""
WITH {REGISTERED_SEPARATORS}, {CSV_LINES}, {_JSON_DOCUMENTS}, {_JSON_LINES},
sources AS (
    SELECT *, source_format IN ('csv', 'json', 'jsonl') AS is_known
    FROM source_registry WHERE is_enabled),
loaded AS (
    SELECT folder, is_corrupt,
        nullif(fields[list_position(names, lower(key_column))], '') AS key_value
    FROM csv_records JOIN sources USING (folder)
    UNION ALL
    SELECT folder, record IS NULL, record ->> key_column
    FROM json_documents JOIN sources USING (folder) WHERE source_format = 'json'
    UNION ALL
    SELECT folder, record IS NULL, record ->> key_column
    FROM json_lines JOIN sources USING (folder) WHERE source_format = 'jsonl')
SELECT folder, entity, if(is_known, 'SUCCESS', 'FAILED') AS load_status,
    (SELECT count(*) FROM landing_files f WHERE f.folder = s.folder AND is_known) AS file_count,
    (SELECT count(*) FROM loaded l WHERE l.folder = s.folder) AS row_count,
    (SELECT count(*) FROM loaded l WHERE l.folder = s.folder AND is_corrupt) AS corrupt_count,
    (SELECT count(*) FROM loaded l WHERE l.folder = s.folder AND key_value IS NULL)
        AS null_key_count
FROM sources s"""


def _build_source_union_cte(entity: str, fields: dict[str, str]) -> str:
    csv_cols = ", ".join(
        f"nullif(fields[list_position(names, '{f}')], '') AS {f}" for f in fields
    )
    json_cols = ", ".join(f"record ->> '{name}'" for name in fields)
    lineage_cols = "landed_at AS ingestion_timestamp, file_path AS source_file"
    source_filter = (
        f"JOIN source_registry USING (folder) WHERE is_enabled AND entity = '{entity}'"
    )
    return f"""
pooled_{entity} AS (
    SELECT {csv_cols}, {lineage_cols} FROM csv_records {source_filter}
    UNION ALL SELECT {json_cols}, {lineage_cols} FROM json_documents {source_filter} AND source_format = 'json'
    UNION ALL SELECT {json_cols}, {lineage_cols} FROM json_lines {source_filter} AND source_format = 'jsonl')"""


# Defines pooled_orders and pooled_events: the union of all enabled sources for each entity.
SOURCE_UNION_CTES = f"""{REGISTERED_SEPARATORS}, {CSV_LINES}, {_JSON_DOCUMENTS}, {_JSON_LINES},
{_build_source_union_cte("orders", ORDER_FIELDS)}, {_build_source_union_cte("events", EVENT_FIELDS)}"""

COLUMNS_FIRST_SEEN = f"""
WITH {_ORDER_LINES},
cells AS (SELECT *, unnest(list_distinct(names)) AS column_name FROM csv_records)
SELECT column_name, min(landed_at)::DATE AS first_landed_on,
    count(DISTINCT file_path) AS file_count,
    count(nullif(fields[list_position(names, column_name)], '')) AS filled_count,
    (SELECT count(*) FROM csv_records) - filled_count AS null_count
FROM cells GROUP BY column_name"""
