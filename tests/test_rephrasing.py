from collections import Counter, defaultdict

from searchtrends.operators.rephrasing import search_refinements, spelling_corrections
from searchtrends.plans import click_jobs

HALF_HOUR = 1_800_000


def refinements_by_hand(rows):
    at = defaultdict(set)
    for user, key, ts in rows:
        if user is not None:
            at[user, ts].add(key)
    times, users = Counter(), defaultdict(set)
    for (user, ts), keys in at.items():
        later = [t for u, t in at if u == user and t > ts]
        if later and min(later) - ts <= HALF_HOUR:
            for pair in {(a, b) for a in keys for b in at[user, min(later)] if a != b}:
                times[pair] += 1
                users[pair].add(user)
    return sorted((a, b, n, len(users[a, b])) for (a, b), n in times.items())


def test_refinements_match_a_walk_through_each_users_searches(spark):
    edge = 10 * HALF_HOUR
    rows = [
        ("u", "tv", edge - 1), ("u", "tv", edge - 1), ("u", "big tv", edge), ("u", "", edge), ("u", "tv", edge + HALF_HOUR),
        ("u", "radio", edge + 2 * HALF_HOUR + 1), ("v", "tv", 5), ("v", "tv", 6), ("v", "big tv", 7), (None, "tv", 5), (None, "x", 6),
    ]
    got = search_refinements(spark.createDataFrame(rows, "user_hash string, key string, ts_ms long"))
    assert sorted(map(tuple, got.collect())) == refinements_by_hand(rows)


def one_edit(a, b):
    """The characters that the only edit from a to b takes out and puts in, or None."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return None
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    if len(a) == len(b):
        return (a[i], b[i]) if a[i + 1 :] == b[i + 1 :] else None
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return (long[i], "") if long[i + 1 :] == short[i:] else None


def corrections_by_hand(counts):
    out = []
    for a, n in counts.items():
        best = [
            (-m, b) for b, m in counts.items()
            if a and b and m >= 10 * n and (edit := one_edit(a, b)) and not "".join(edit).isdigit()
        ]
        if best:
            out.append((a, n, min(best)[1], -min(best)[0]))
    return sorted(out)


def test_corrections_match_all_pairs(spark, data_dir):
    counts = {"zentab pro": 40, "zentab pr0": 2, "zentabpro": 4, "zentab proo": 5, "drone 1": 100, "drone 11": 3, "drone 12": 30,
              "a": 20, "": 50, "b": 1, "aa": 2, "zentap pro": 1, "zentap pr": 1, "drone x": 1, "drone ": 1}
    events = spark.createDataFrame([(k,) for k, n in counts.items() for _ in range(n)], "key string")
    want = corrections_by_hand(counts)
    assert sorted(map(tuple, spelling_corrections(events).collect())) == want and len(want) > 5
    folder = f"{data_dir}/sf0.001"
    counts = Counter(r.key for r in click_jobs.click_events(spark, folder).collect())
    assert sorted(map(tuple, click_jobs.search_spelling_corrections(spark, folder).collect())) == corrections_by_hand(counts)


def test_backtest_counts_both_windows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    day = 86_400_000
    at = click_jobs._ms("2026-05-02T00:00")
    times = defaultdict(list)
    for r in click_jobs.click_events(spark, folder).collect():
        times[r.key].append(r.ts_ms)
    slopes = {r.key: r.slope for r in click_jobs.trend_slopes_in_range(spark, folder, "2020-01-01T00:00", "2026-05-02T00:00").collect() if r.slope}
    got = {r.key: r for r in click_jobs.trend_backtest(spark, folder).collect()}
    assert got.keys() == slopes.keys()
    for key, r in got.items():
        before = sum(at - 30 * day <= t < at for t in times[key])
        after = sum(at <= t < at + 30 * day for t in times[key])
        assert (r.hits_before, r.hits_after) == (before, after)
        assert r.confirmed == (after > before if slopes[key] > 0 else after < before)
