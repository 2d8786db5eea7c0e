"""Text and time expressions.

The site database compares staff numbers, department codes and usernames
case-insensitively and ignores trailing spaces; ``fold`` reproduces that
comparison key while the stored spelling is kept for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed around a typed staff ID: ASCII white space, next line,
# every Unicode space separator (no-break, ideographic, line and paragraph
# separators, ...) and the byte-order mark.
ID_PADDING = r"[\s\x{0085}\p{Z}\x{FEFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c) -> Column:
    """Comparison key: upper case (full Unicode mapping), trailing spaces ignored."""
    return F.upper(F.rtrim(_col(c)))


def clean_id(c) -> Column:
    """A typed staff ID without surrounding white space, upper-cased."""
    return F.upper(F.regexp_replace(_col(c), f"^{ID_PADDING}+|{ID_PADDING}+$", ""))


def datetime_text(c) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS``; null stays null."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")


def days_label(n) -> Column:
    """``1 Day`` or ``N Days``."""
    n = _col(n)
    return F.when(n == 1, F.lit("1 Day")).otherwise(F.concat(n.cast("string"), F.lit(" Days")))


def is_casual(pf, prefix: str = "CA") -> Column:
    """Casual staff numbers start with ``CA`` in any case."""
    return F.coalesce(F.upper(_col(pf)).startswith(prefix.upper()), F.lit(False))


def epoch_seconds_exact(ts) -> Column:
    """Seconds since the epoch with microsecond fractions, as double."""
    return F.unix_micros(_col(ts)) / F.lit(1_000_000.0)


def seconds_of_day(ts) -> Column:
    """Seconds since midnight in the session time zone, with fractions."""
    ts = _col(ts)
    return (F.unix_micros(ts) - F.unix_micros(F.date_trunc("day", ts))) / F.lit(1_000_000.0)


def day_of(ts) -> Column:
    """Calendar day of a timestamp on the site clock (the session time zone)."""
    return F.to_date(_col(ts))


def idle_exceeded(ts, last, seconds: int) -> Column:
    """True when ``ts`` is strictly more than ``seconds`` after ``last``."""
    return (F.unix_micros(_col(ts)) - F.unix_micros(_col(last))) > F.lit(seconds * 1_000_000)
