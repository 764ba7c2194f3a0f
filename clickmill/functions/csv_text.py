"""Column expressions for splitting CSV export lines into fields.

``from_csv`` requires a fixed schema, but each export file has its own header and records may
have missing or extra fields. These expressions handle any number of fields per line.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a comma and the following field. Quoting starts only if the field's first character is a quote.
_FIELD = r',((?:"(?:[^"]++|"")*+"?)?[^,]*+)'
_QUOTED_FIELD = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _QUOTED_FIELD, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(field, _QUOTED_FIELD, 2)
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of strings.

    Inside double quotes, commas are literal and a doubled quote is an escaped quote. Backslash
    is not an escape character, and an unclosed quoted field extends to the end of the line.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def ends_inside_quotes(line: Column) -> Column:
    """Return whether the last field of a line has an unclosed quote."""
    return line.rlike(_UNCLOSED_QUOTE)


def null_if_empty(text: Column) -> Column:
    """Convert empty strings, which exports use for missing values, to null."""
    return F.nullif(text, F.lit(""))
