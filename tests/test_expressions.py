import pytest
from pyspark.sql import functions as F

from searchtrends.functions.expressions import duration_text, log_time_millis, normalize_key, ntz_millis, period_millis


@pytest.mark.parametrize(
    "raw, key",
    [
        ("x-men", "xmen"),
        ("Refurbished cellphone.s", "refurbished cellphones"),
        ("LaborDay_Phones_20110902", "laborday_phones_20110902"),
        ("a - b", "a  b"),
        (" A\t\tB ", "a b"),
        ("Pokémon", "pokmon"),
        ("!!!", ""),
        ("ZENTAB\x0bPRO\r\n", "zentab pro"),
        ("zentab\f  pr0?", "zentab pr0"),
        ('42" tv', "42 tv"),
    ],
)
def test_normalize_key(spark, raw, key):
    got = spark.createDataFrame([(raw,)], "q string").select(normalize_key("q")).first()[0]
    assert got == key


@pytest.mark.parametrize(
    "raw, ms",
    [
        ("2011-08-25T12:23:22.99", 1314275002990),
        ("2011-08-25T12:23:22.9", 1314275002900),
        ("2011-08-25T12:23:22", 1314275002000),
        ("2011-08-25T12:23", 1314274980000),
        ("2011-8-5T1:02", 1312506120000),
        ("1969-12-31T23:59", -60000),
        ("query_time", None),
        ("2011-08-25", None),
        ("2011-08-25 12:23:22", None),
        ("2011-08-25T12:23:22Z", None),
        ("2011-08-25T12:23:22.1234", None),
        ("2011-02-30T00:00", None),
        ("null", None),
        ("", None),
        (None, None),
    ],
)
def test_log_time_millis(spark, raw, ms):
    got = spark.createDataFrame([(raw,)], "t string").select(log_time_millis("t")).first()[0]
    assert got == ms


def test_log_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Amsterdam")
    try:
        got = spark.createDataFrame([("2011-03-27T02:30",)], "t string").select(log_time_millis("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == 1301193000000


def test_ntz_millis_truncates_and_ignores_zone(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2026-03-02 12:30:25.844999' AS a, TIMESTAMP_NTZ'1969-12-31 23:59:59.9995' AS b"
    )
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        a, b = df.select(ntz_millis("a"), ntz_millis("b")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert a == 1772454625844
    assert b == -1


@pytest.mark.parametrize(
    "slope, text",
    [
        (1467.192565786271, "11 minutes "),
        (81.82524529984394, "3 hours and 23 minutes "),
        (-281.536991015932, "59 minutes "),
        (-215.9014109130933, "1 hours and 17 minutes "),
        (-3.488318706572149, "3 days, 7 hours and 37 minutes "),
        (1e9 / 7230000, "2 hours and "),
        (1e9 / 86410000, "1 days, "),
        (1e9 / 30000, ""),
    ],
)
def test_duration_wording(spark, slope, text):
    df = spark.createDataFrame([(slope,)], "slope double")
    assert df.select(duration_text(period_millis("slope"))).first()[0] == text


def test_period_beyond_bigint_is_null(spark):
    df = spark.createDataFrame([(1e-12,), (0.0,)], "slope double")
    rows = df.select(period_millis("slope").alias("p"), duration_text(period_millis("slope")).alias("t")).collect()
    assert [(r.p, r.t) for r in rows] == [(None, None), (None, None)]


def _python_log_millis(text):
    """Independent reading of a log time with the standard library, for comparison."""
    import datetime as dt
    import re

    m = re.fullmatch(r"(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d{1,3}))?)?", text)
    if not m:
        return None
    y, mo, d, h, mi, se, fr = m.groups()
    try:
        t = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(se or 0), tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1000 + int((fr or "0").ljust(3, "0"))


def test_log_time_against_standard_library(spark):
    import random

    rng = random.Random(42)
    pieces = {
        "year": ["2026", "1969", "2011", "999", "20260"],
        "month": ["3", "03", "12", "13", "0", "003"],
        "day": ["7", "07", "29", "30", "31", "32"],
        "sep": ["T", "T", "T", " ", "t"],
        "hour": ["9", "09", "23", "24"],
        "minute": ["5", "05", "59", "60"],
        "second": ["", ":1", ":01", ":59", ":60"],
        "frac": ["", ".9", ".99", ".999", ".1234", "."],
        "tail": ["", "", "", "Z", "+01:00", "\r"],
    }
    texts = set()
    for _ in range(400):
        p = {k: rng.choice(v) for k, v in pieces.items()}
        frac = p["frac"] if p["second"] else ""
        texts.add(f"{p['year']}-{p['month']}-{p['day']}{p['sep']}{p['hour']}:{p['minute']}{p['second']}{frac}{p['tail']}")
    df = spark.createDataFrame([(t,) for t in sorted(texts)], "t string")
    got = {r.t: r.ms for r in df.select("t", log_time_millis("t").alias("ms")).collect()}
    mismatched = {t: (got[t], _python_log_millis(t)) for t in texts if got[t] != _python_log_millis(t)}
    assert not mismatched


def test_duration_past_the_whole_numbers_of_a_double(spark):
    text = spark.range(1).select(duration_text(F.lit(4_611_686_018_371_199_995))).first()[0]
    assert text == "53375995582 days, 23 hours and 59 minutes "
