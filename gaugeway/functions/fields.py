"""Split a string column of CSV lines into fields.

Spark's CSV reader cannot distinguish a missing trailing field from an empty one, and it skips
blank lines. Loads that must count fields or quarantine every invalid line use this instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted fields. Commas inside double quotes are not delimiters.

    Unquoting happens here, and only for the few lines that contain quotes. Doing it per column
    makes the generated code for a wide record too large for the JVM to compile.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.regexp_replace(field, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
