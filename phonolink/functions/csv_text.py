"""Expressions for parsing raw CSV lines, for files whose rows may not match the header.

Spark's CSV reader silently pads or truncates rows and renames problematic header fields; these expressions
preserve both as written.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from phonolink.functions.cells import quoted

# Matches one field and its trailing comma. Possessive quantifiers avoid a regex stack overflow on long fields.
_FIELD_PATTERN = '("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'

_BYTE_ORDER_MARK = "\ufeff"


def has_content(line_col: str) -> Column:
    """Return false if the line is empty or contains only spaces. Blank lines are neither headers nor records."""
    return F.expr(f"ltrim({quoted(line_col)}) <> ''")


def _fields_sql(line_sql: str) -> str:
    raw_fields = f"regexp_extract_all(concat({line_sql}, ','), '{_FIELD_PATTERN}', 1)"
    unquoted = """IF(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({line_sql}, '"'), transform({raw_fields}, field -> {unquoted}), split({line_sql}, ','))"""


def split_fields(line_col: str) -> Column:
    """Split a CSV line into unquoted fields. Empty fields become empty strings."""
    return F.expr(_fields_sql(quoted(line_col)))


def parse_header(header_col: str) -> Column:
    """Parse a header line into column names, stripping any byte-order mark. A null line gives an empty array."""
    without_bom = f"regexp_replace({quoted(header_col)}, '^{_BYTE_ORDER_MARK}', '')"
    return F.expr(f"coalesce({_fields_sql(without_bom)}, array())")


def as_field(text: Column) -> Column:
    """Format a single-line value as a CSV field, quoting it if it contains a comma or a quote."""
    quoted_text = F.concat(
        F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(text.contains(",") | text.contains('"'), quoted_text).otherwise(text)
