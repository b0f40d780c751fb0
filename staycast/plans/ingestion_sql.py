"""DuckDB reference queries for the ingestion jobs."""

from staycast.plans.inputs_sql import COLUMNS, COLUMN_TYPES, render_per_column

_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_INTEGER_PATTERN = "-?[0-9]+"
_DECIMAL_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
_BOOLEAN_PATTERN = "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]"


def _safe_cast(expr: str, data_type: str) -> str:
    if data_type == "string":
        return expr
    pattern = {"double": _DECIMAL_PATTERN, "boolean": _BOOLEAN_PATTERN}.get(
        data_type, _INTEGER_PATTERN
    )
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast({expr} AS {data_type}) END"


_LINES_AND_HEADERS = f"""
lines AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '({_FIELD_PATTERN})(,({_FIELD_PATTERN}))*') THEN
        list_transform(
            regexp_extract_all(line_text || ',', '({_FIELD_PATTERN}),', 1),
            lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)
    END AS fields
    FROM export_lines
), headers AS (
    SELECT file_id, line_text AS header, fields AS written,
        list_transform(fields, lambda f:
            translate(f, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_')) AS names
    FROM lines WHERE line_no = 1 AND line_text <> '' AND fields IS NOT NULL
), checked AS (
    SELECT file_id, names,
        list_filter({COLUMNS}, lambda c: NOT list_contains(names, c)) AS missing_columns,
        list_filter({COLUMNS}, lambda c: len(list_filter(names, lambda n: n = c)) > 1)
            AS repeated_columns,
        list_filter(names, lambda n: NOT list_contains({COLUMNS}, n)) AS extra_columns,
        len(missing_columns) + len(repeated_columns) = 0 AS is_sound,
        names = {COLUMNS} AS is_standard
    FROM (
        SELECT file_id, coalesce(names, []) AS names
        FROM (SELECT DISTINCT file_id FROM export_lines) LEFT JOIN headers USING (file_id)
    )
)"""

_VALIDATED_RECORDS = f"""{_LINES_AND_HEADERS},
texts AS (
    SELECT *, {render_per_column("nullif(fields[list_position(names, '{c}')], '') AS raw_{c}", COLUMNS)}
    FROM lines JOIN checked USING (file_id) WHERE line_no <> 1 AND line_text <> ''
), typed AS (
    SELECT *, {", ".join(f"{_safe_cast('raw_' + c, data_type)} AS {c}" for c, data_type in COLUMN_TYPES.items())}
    FROM texts
), records AS (
    SELECT *,
        CASE {render_per_column("WHEN raw_{c} IS NOT NULL AND {c} IS NULL THEN '{c}'", COLUMNS, " ")} END AS bad,
        CASE WHEN NOT is_sound THEN 'header'
             WHEN fields IS NULL THEN 'quotes'
             WHEN len(fields) <> len(names) THEN 'field_count'
             WHEN raw_customer_id IS NULL THEN 'no_id'
             WHEN bad IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed
)"""

_NARROWEST_TYPE = " ".join(
    f"WHEN count(text) = count({_safe_cast('text', data_type)}) THEN '{data_type}'"
    for data_type in ("int", "bigint", "double", "boolean")
)

FILE_SCHEMAS = f"""
WITH {_LINES_AND_HEADERS},
cells AS (
    SELECT file_id, unnest(range(len(fields))) AS position, nullif(unnest(fields), '') AS text
    FROM lines JOIN headers USING (file_id)
    WHERE line_text NOT IN ('', header) AND len(fields) = len(written)
), columns AS (
    SELECT file_id, unnest(range(len(written))) AS position, unnest(written) AS column_name
    FROM headers
)
SELECT file_id, position::int AS position, column_name,
    CASE WHEN count(text) = 0 THEN 'string' {_NARROWEST_TYPE} ELSE 'string' END AS data_type,
    data_type IN ('int', 'bigint', 'double') AS is_numeric, count(text) AS value_count
FROM columns LEFT JOIN cells USING (file_id, position)
GROUP BY file_id, position, column_name
"""

HEADER_CHECKS = f"WITH {_LINES_AND_HEADERS} SELECT * EXCLUDE (names) FROM checked"

REJECTED_LINES = f"""
WITH {_VALIDATED_RECORDS}
SELECT file_id, line_no, reason, if(reason = 'bad_value', bad, NULL) AS column_name, line_text
FROM records WHERE reason IS NOT NULL
"""

ACCEPTED_RECORDS = f"""
WITH {_VALIDATED_RECORDS}
SELECT file_id, line_no, split_name, {", ".join(COLUMNS)} FROM records WHERE reason IS NULL
"""

MERGED_CUSTOMERS = f"""
SELECT {", ".join(COLUMNS)}, update_id, changed_at FROM subscriber_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
UNION ALL
SELECT *, NULL, NULL FROM subscribers_train ANTI JOIN subscriber_updates USING (customer_id)
"""
