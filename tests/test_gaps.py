import random

import pytest
from conftest import events_df

from searchtrends.operators import gaps


def test_gap_slope_of_the_golden_key(spark):
    times = [1313801494837, 1313924071886, 1314550440642, 1315396824753]
    events = events_df(spark, [("hp touchpad", t) for t in times] + [("tom tom", 5)] * 3 + [("zune", 1)])
    got = {r.key: (r.n, r.slope) for r in gaps.gap_slopes(events).collect()}
    assert got == {"hp touchpad": (3, 361903531.0), "tom tom": (2, 0.0)}


@pytest.mark.parametrize("bucket_ms", [1, 5, 3_600_000])
def test_arrival_gaps_match_brute_force(spark, bucket_ms):
    rng = random.Random(bucket_ms)
    rows = [(k, rng.randrange(0, 60)) for k in ["a", "b", "c"] for _ in range(rng.randrange(1, 40))]
    got = sorted((r.key, r.x, r.gap_ms) for r in gaps.arrival_gaps(events_df(spark, rows), bucket_ms).collect())
    want = []
    for k in ["a", "b", "c"]:
        ts = sorted(t for kk, t in rows if kk == k)
        want += [(k, i, ts[i + 1] - ts[i]) for i in range(len(ts) - 1)]
    assert got == sorted(want)
    slopes = {r.key: r.slope for r in gaps.gap_slopes(events_df(spark, rows), bucket_ms).collect()}
    for k in ["a", "b", "c"]:
        g = [gap for kk, x, gap in want if kk == k]
        n = len(g)
        if n >= 2:
            mx = (n - 1) / 2
            my = sum(g) / n
            exact = sum((x - mx) * (y - my) for x, y in enumerate(g)) / sum((x - mx) ** 2 for x in range(n))
            assert slopes[k] == pytest.approx(exact, rel=1e-9, abs=1e-9)


def test_gap_report_wording(spark):
    s = spark.createDataFrame([("hp touchpad", 3, 361903531.0), ("tom tom", 2, 0.0), ("faster", 5, -7230000.0)], "key string, n long, slope double")
    rows = {(r.list, r["rank"]): r for r in gaps.gap_report(s, 2).collect()}
    assert rows[("growing", 1)].key == "faster"
    assert rows[("growing", 1)].explanation == (
        'Every time someone searches for "faster", it will statistically take 2 hours and less for the next person to search for it'
    )
    assert rows[("declining", 1)].explanation == (
        'Every time someone searches for "hp touchpad", it will statistically take 4 days, 4 hours and 31 minutes longer'
        " for the next person to search for it"
    )
    assert rows[("growing", 2)].key == "tom tom" and rows[("declining", 2)].key == "tom tom"
