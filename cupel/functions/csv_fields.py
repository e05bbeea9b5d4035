"""Split a CSV line whose number of fields is not known in advance.

``from_csv`` requires a fixed schema and does not expose a line's field count, which is needed for
header validation and for quarantining malformed rows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_COMMA_AND_FIELD = rf',("{_QUOTED_TEXT}"?[^,]*+|[^,]*+)'
_OUTER_QUOTES = rf'(?s)\A"({_QUOTED_TEXT})"?(.*)'


def split_fields(line: Column) -> Column:
    """Split an RFC 4180 record into an array of unquoted strings.

    Whitespace is preserved. Quoting only begins at the start of a field, and an unclosed quote runs
    to the end of the line. Lines without quotes (the common case) use a plain split as a fast path.
    """
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_COMMA_AND_FIELD))
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _OUTER_QUOTES, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _OUTER_QUOTES, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)
