"""Parse dates and timestamps from ``M/d/yy`` and ``H:mm`` strings, or from a custom format.

Unparseable strings return null. Results do not depend on the session time zone, ANSI mode or
time parser policy.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeway.functions.numbers import is_full_match

SECONDS_PER_DAY = 86_400

_DATE_PATTERN = r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}"
_TIME_PATTERN = r"(?:[01]?[0-9]|2[0-3]):[0-5][0-9]"


def parse_date(column: str) -> Column:
    """Parse a ``M/d/yy`` string as a date in the years 2000 to 2099."""
    text = F.col(column)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.concat(F.lit("20"), F.substring_index(text, "/", -1))
    return F.when(
        is_full_match(text, _DATE_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_timestamp(date_column: str, time_column: str) -> Column:
    """Parse a ``M/d/yy`` date string and a 24-hour ``H:mm`` time string as a UTC timestamp."""
    time_text = F.col(time_column)
    hour = F.substring_index(time_text, ":", 1).try_cast("bigint")
    minute = F.substring_index(time_text, ":", -1).try_cast("bigint")
    seconds_of_day = F.when(
        is_full_match(time_text, _TIME_PATTERN), hour * 3600 + minute * 60
    )
    midnight_epoch = (
        F.unix_date(parse_date(date_column)).cast("bigint") * SECONDS_PER_DAY
    )
    return F.timestamp_seconds(midnight_epoch + seconds_of_day)


def parse_formatted_timestamp(text: Column, time_format: str) -> Column:
    """The UTC instant that the whole of ``text`` names in a format such as ``dd.MM.yyyy HHmm``.

    The letters are y, M, d, H, m and s. A single one stands for one or two digits, a repeated
    one for that many, and ``yy`` for the years from 2000. All else stands for itself.
    """
    pattern, group_refs = "", {}
    for token in re.finditer(r"([A-Za-z])\1*|.", time_format):
        letter, width = token[1], len(token[0])
        if not letter or letter in "TZ":
            pattern += re.escape(token[0])
        elif letter in "yMdHms" and letter not in group_refs:
            pattern += f"([0-9]{{{width if width > 1 else '1,2'}}})"
            group_refs[letter] = "20" * (token[0] == "yy") + f"${len(group_refs) + 1}"
        else:
            raise ValueError(
                f"cannot read {token[0]!r} in the time format {time_format!r}"
            )
    if not group_refs.keys() >= set("yMd"):
        raise ValueError(
            f"the time format {time_format!r} lacks the year, the month or the day"
        )
    replacement = "{y}-{M}-{d} {H}:{m}:{s}Z".format_map(
        dict.fromkeys("Hms", 0) | group_refs
    )
    normalized = F.regexp_replace(text, rf"\A{pattern}\z", replacement)
    return F.when(is_full_match(text, pattern), normalized.try_cast("timestamp_ltz"))


def to_utc_date(timestamp: str | Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
