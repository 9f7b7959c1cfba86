"""DuckDB SQL for the ingestion queries."""

from shelfcast.queries.common_sql import format_each, finite_or_null
from shelfcast.queries.ingestion import SALES_NUMERIC_COLUMNS, SALES_STRING_COLUMNS

_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^,"]*)'
_DECIMAL_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
_NUMERIC_COLUMNS = ("month", "year", "sellin", "sellout")
_EXTRACT_FIELD_TEMPLATE = (
    "CASE WHEN fields[list_position(names, '{0}')] NOT IN "
    "('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null') "
    "THEN fields[list_position(names, '{0}')] END AS {0}_text"
)
_PARSE_NUMBER_TEMPLATE = (
    f"CASE WHEN regexp_full_match({{0}}_text, '{_DECIMAL_PATTERN}') "
    "THEN TRY_CAST({0}_text AS DOUBLE) END AS {0}"
)
_NORMALIZE_NULLS_TEMPLATE = (
    "if({0} IN ('', 'NA', 'N/A', 'NaN', 'nan', 'NULL', 'null'), NULL, {0}) AS {0}"
)
_IS_PARSEABLE_TEMPLATE = (
    "({0}_text IS NULL OR {0} IS NOT NULL OR trim({0}_text) IN ('inf', '-inf'))"
)

# All lines from the train and test folders, with parsed values and a validity flag (``sound``).
VALIDATED_LINES_CTE = f"""
split AS (
    SELECT *, CASE WHEN regexp_full_match(raw_text, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*') THEN [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(raw_text || ',', '({_FIELD_PATTERN}),', 1)
    ] END AS fields
    FROM export_lines WHERE folder IN ('train', 'test')
),
headers AS (
    SELECT folder, file_name, first(fields ORDER BY line_id) AS names
    FROM split WHERE line_no = 1 GROUP BY ALL
),
texts AS (
    SELECT *, {format_each(_EXTRACT_FIELD_TEMPLATE, ("sku_name", *_NUMERIC_COLUMNS))}
    FROM split LEFT JOIN headers USING (folder, file_name)
),
judged AS (
    SELECT *, coalesce(
        line_no <> 1 AND len(fields) = len(names) AND sku_name_text IS NOT NULL
        AND year BETWEEN 1 AND 9999 AND year = floor(year)
        AND month BETWEEN 1 AND 12 AND month = floor(month)
        AND (folder = 'test' OR list_has_all(names, ['sellin', 'sellout'])
            AND {format_each(_IS_PARSEABLE_TEMPLATE, ("sellin", "sellout"), " AND ")}),
        false) AS sound
    FROM (SELECT *, {format_each(_PARSE_NUMBER_TEMPLATE, _NUMERIC_COLUMNS)} FROM texts)
)"""

ACCEPTED_SALES_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, sku_name_text AS sku_name, CAST(month AS INTEGER) AS month,
    CAST(year AS INTEGER) AS year, {finite_or_null("sellin")} AS sellin, {finite_or_null("sellout")} AS sellout
FROM judged WHERE sound AND folder = 'train'
"""

DISTINCT_CSV_REQUESTS = f"""
WITH {VALIDATED_LINES_CTE}
SELECT sku_name_text AS sku_name, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month,
    count(*) AS line_count, min(line_id) AS first_line_id
FROM judged WHERE sound AND folder = 'test' GROUP BY ALL
"""

REJECTED_LINES = f"""
WITH {VALIDATED_LINES_CTE}
SELECT line_id, folder, file_name, line_no, raw_text
FROM judged WHERE line_no <> 1 AND raw_text <> '' AND NOT sound
"""

UPLOAD_FILE_RECORDS = f"""
WITH export_lines AS (FROM upload_lines), {VALIDATED_LINES_CTE}
SELECT folder, file_name, count(*) FILTER (sound) AS accepted_lines,
    count(*) FILTER (line_no <> 1 AND raw_text <> '' AND NOT sound) AS rejected_lines,
    count(*) FILTER (line_no <> 1 AND raw_text = '') AS empty_lines
FROM judged GROUP BY ALL
"""

# Source rows with null markers and non-finite numbers set to null and invalid keys filtered out.
CLEANED_FULL_SALES = f"""
FROM (
    SELECT {_NORMALIZE_NULLS_TEMPLATE.format("sku_name")}, month, year,
        {format_each(finite_or_null("{0}") + " AS {0}", SALES_NUMERIC_COLUMNS)}, {format_each(_NORMALIZE_NULLS_TEMPLATE, SALES_STRING_COLUMNS)}
    FROM sku_history
)
WHERE sku_name IS NOT NULL AND year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
"""

PRUNED_SALES = f"""
SELECT sku_name, month, year, {finite_or_null("sellin")} AS sellin, {finite_or_null("sellout")} AS sellout
FROM sku_history
"""

COLUMN_AUDIT = """
WITH states AS (
    SELECT CASE
        WHEN COLUMNS(*) IS NULL THEN 'null'
        WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND NOT isfinite(TRY_CAST(COLUMNS(*) AS DOUBLE))
            THEN 'non-finite'
        ELSE 'sound' END AS '\\0'
    FROM sku_history
)
SELECT column_name,
    CASE
        WHEN column_name IN ('sku_name', 'month', 'year') THEN 'key'
        WHEN column_name IN ('sellin', 'sellout') THEN 'measure'
        WHEN column_name IN (SELECT column_name FROM data_dictionary WHERE row_position >= 36)
            THEN 'category'
        WHEN contains(column_name, 'channel') THEN 'channel'
        ELSE 'unused' END AS role,
    column_name IN (SELECT column_name FROM data_dictionary) AS documented,
    count(*) AS row_count,
    count(*) FILTER (state = 'null') AS null_count,
    count(*) FILTER (state = 'non-finite') AS non_finite_count
FROM (UNPIVOT states ON COLUMNS(*) INTO NAME column_name VALUE state)
GROUP BY column_name
"""

_CORRELATION_PAIRS = [
    *(
        ("sellin", other_col)
        for other_col in ("sellout", "onhand_inventory", "leftover_inventory")
    ),
    *(
        (total, f"{total}_channel_{channel}")
        for total in ("sellin", "sellout", "onhand_inventory")
        for channel in range(1, 10)
    ),
]

MEASURE_CORRELATIONS = " UNION ALL ".join(f"""
SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM sku_history WHERE isfinite({a}) AND isfinite({b})
""" for a, b in _CORRELATION_PAIRS)
