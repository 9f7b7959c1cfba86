"""SQL templates for parsing CSV fields and numbers, for use with ``functions.sql``.

Spark's CSV reader assumes the same column order in all files and tolerates malformed quoting.
These expressions support a different column order per file and detect malformed lines.
"""

# Strings that represent a missing value in any field, or an infinite measure.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")
INFINITY_MARKERS = ("inf", "-inf")

# Possessive quantifiers avoid backtracking and deep recursion on long lines.
_OPEN_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_OPEN_QUOTED_FIELD_PATTERN}"|[^,"]*+)'
_DECIMAL_PATTERN = r"\A *+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *+\z"

# Split a line into fields, preserving quotes. Returns null if the quoting is malformed.
SPLIT_FIELDS = rf"""CASE
    WHEN NOT contains({{0}}, '"') THEN split({{0}}, ',')
    WHEN {{0}} RLIKE r'\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z'
        THEN regexp_extract_all({{0}} || ',', r'({_FIELD_PATTERN}),')
END"""

# Whether a line ends inside a quoted field. Only a quote at the start of a field opens one.
HAS_UNCLOSED_QUOTE = rf"""{{0}} RLIKE r'\A(?:(?:{_OPEN_QUOTED_FIELD_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD_PATTERN}\z'"""

# Strip a field's enclosing quotes and unescape doubled quotes.
UNQUOTE = """if(startswith({0}, '"'), replace(substr({0}, 2, length({0}) - 2), '""', '"'), {0})"""

NULL_IF_MARKER = f"if({{0}} IN {NULL_MARKERS}, null, {{0}})"
IS_INFINITY_MARKER = f"trim({{0}}) IN {INFINITY_MARKERS}"

# Parse a number with optional sign, exponent and surrounding spaces. Returns null if invalid.
PARSE_DOUBLE = f"if({{0}} RLIKE r'{_DECIMAL_PATTERN}', try_cast({{0}} AS DOUBLE), null)"


def build_integer_cast_template(min_value: int, max_value: int) -> str:
    """Build a template that casts in-range whole numbers to INT and returns null otherwise."""
    in_range = f"{{0}} BETWEEN {min_value} AND {max_value}"
    return "if(" + in_range + " AND {0} % 1 = 0, try_cast({0} AS INT), null)"
