"""Column expressions shared by every job.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors; nothing here evaluates
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first line of every landed log file, exactly as written.
LOG_HEADER = "user;sku;category;query;click_time;query_time;city;country;location;time_spent"

# Positions (1-based) of the ten fields of a log line.
LOG_FIELDS = [
    "user",
    "sku",
    "category",
    "query",
    "click_time",
    "query_time",
    "city",
    "country",
    "location",
    "time_spent",
]

# Accepted log times: date, the letter T, hour:minute, optional seconds and an
# optional 1-3 digit fraction; one or two digits for every part but the year.
# The appended 'Z' pins the result to UTC whatever the session zone is.
LOG_TIME_PATTERN = "yyyy-M-d'T'H:m[:s[.SSS]]X"
# The same shape as a regular expression; the parser alone would also take
# a lower-case t, a longer year or a zero-padded three-digit month.
LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\.[0-9]{1,3})?)?\z"

# Rates are scaled by this factor so that slopes stay readable numbers.
RATE_SCALE = 1e9

# Durations used by the wording of trend periods.
MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
MS_PER_MINUTE = 60_000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def normalize_key(col: Column | str) -> Column:
    """The grouping key of a search string.

    In this order: every run of white space becomes one space, every
    character other than an ASCII letter, digit, underscore or space is
    deleted, surrounding spaces are trimmed and the text is lower-cased.
    Deleting punctuation after collapsing white space keeps inner double
    spaces such as ``a  b`` from ``a - b``.  A string may normalize to the
    empty key, which is a key like any other.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(c, r"[ \t\n\x0B\f\r]+", " ")
    kept = F.regexp_replace(collapsed, r"[^A-Za-z0-9_ ]", "")
    return F.lower(F.trim(kept))


def log_time_millis(col: Column | str) -> Column:
    """Epoch milliseconds of a raw log time, read as UTC; null when it does not parse."""
    c = F.col(col) if isinstance(col, str) else col
    parsed = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(LOG_TIME_PATTERN))
    return F.when(c.rlike(LOG_TIME_SHAPE), F.unix_millis(parsed))


def ntz_millis(col: Column | str) -> Column:
    """Epoch milliseconds of a ``timestamp_ntz``, truncated (floored) from microseconds.

    Works on the stored wall-clock value, so the session time zone never
    changes the result.
    """
    c = F.col(col) if isinstance(col, str) else col
    micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), c)
    # floor, not truncation toward zero, so instants before 1970 stay ordered;
    # the double quotient is exact to the millisecond for |micros| < 2^53.
    return F.floor(micros / F.lit(1000)).cast("long")


def millis_to_ntz(col: Column | str) -> Column:
    """A ``timestamp_ntz`` holding the given epoch milliseconds as wall-clock time."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("MILLISECOND", c, F.expr(_EPOCH_NTZ))


def period_millis(slope: Column | str, scale: float = RATE_SCALE) -> Column:
    """Whole milliseconds it takes a rate with this slope to change by one.

    ``scale / abs(slope)`` truncated; null for a zero slope and when the
    value does not fit a bigint.
    """
    s = F.col(slope) if isinstance(slope, str) else slope
    raw = F.try_divide(F.lit(scale), F.abs(s))
    # 2**63 is the first double past the bigint range.
    return F.when(raw < F.lit(float(2**63)), F.floor(raw).cast("long"))


def duration_text(ms: Column | str) -> Column:
    """Words for a duration in whole days, hours and minutes.

    Each part is left out when zero, there are no singular forms, trailing
    spaces are kept and a duration under a minute gives the empty string.
    """
    m = (F.col(ms) if isinstance(ms, str) else ms).cast("long")

    def whole(value: Column, unit: int) -> Column:
        return F.call_function("div", value, F.lit(unit))  # division of longs; that of doubles is wrong past 2**53

    days, hours, minutes = whole(m, MS_PER_DAY), whole(m % MS_PER_DAY, MS_PER_HOUR), whole(m % MS_PER_HOUR, MS_PER_MINUTE)

    def part(n: Column, word: str) -> Column:
        return F.when(n > 0, F.concat(n.cast("string"), F.lit(word))).otherwise(F.lit(""))

    text = F.concat(part(days, " days, "), part(hours, " hours and "), part(minutes, " minutes "))
    return F.when(m.isNotNull(), text)


def double_text(col: Column | str) -> Column:
    """Decimal text of a double as the JVM prints it (``1.4671925657862E-6`` style)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
