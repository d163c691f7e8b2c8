import math
import os
import random
from collections import Counter, defaultdict

import pytest
from conftest import events_df

from searchtrends.operators.bursts import search_bursts
from searchtrends.plans import click_jobs


def viterbi(counts):
    """Bursts of one key by a plain pass over all its gaps."""
    times = sorted(counts)
    gaps = [b - a for a, b in zip(times, times[1:])]
    if not gaps:
        return []
    n, mean = len(gaps), sum(gaps) / len(gaps)
    price, usual, burst = math.log(n), (0.0, ()), (-math.inf, ())
    for i, gap in enumerate(gaps):  # runs are kept as nested pairs (earlier runs, first gap, last gap)
        value = math.log(2) - gap / mean
        new, on = (usual[0] - price + value, (usual[1], i, i)), (burst[0] + value, (*burst[1][:2], i) if burst[1] else ())
        usual = max(usual, burst, key=lambda s: s[0])
        burst = max(new, on, key=lambda s: s[0])
    runs, at = [], max(usual, burst, key=lambda s: s[0])[1]
    while at:
        at, a, b = at
        worth = sum(math.log(2) - g / mean for g in gaps[a : b + 1]) - price
        runs.append((times[a], times[b + 1], b - a + 2, sum(counts[t] for t in times[a : b + 2]), worth))
    return [r for r in reversed(runs) if r[-1] > 0]


def same(found, rows):
    by_key, own = defaultdict(Counter), defaultdict(list)
    for key, t in rows:
        by_key[key][t] += 1
    for r in sorted(found, key=lambda r: (r.key, r.start_ms)):
        own[r.key].append((r.start_ms, r.end_ms, r.instants, r.hits, r.worth))
    for key, counts in by_key.items():
        expected = viterbi(counts)
        assert [r[:4] for r in own[key]] == [r[:4] for r in expected], key
        assert [r[4] for r in own[key]] == pytest.approx([r[4] for r in expected], rel=1e-9, abs=1e-9)
    return sum(map(len, own.values()))


@pytest.mark.parametrize("bucket_ms", [40, 1000, 10**7])
def test_equals_a_plain_pass_over_each_key(spark, bucket_ms):
    r, rows = random.Random(5), [("once", 3), ("copies", 5), ("copies", 5)]
    for k in range(40):
        at = r.randrange(-500, 500)
        for _ in range(r.choice([2, 5, 40, 300])):
            at += r.choice([1, 3, 500]) if r.random() < 0.05 else r.randint(1, 9) * (1 if (at // 400) % 3 else 12)
            rows += [(f"k{k}", at)] * r.choice([1, 1, 2])
    assert same(search_bursts(events_df(spark, rows), bucket_ms).collect(), rows) > 20


def test_click_table_and_empty_table(spark, data_dir):
    for size in ("sf0.001", "odd"):
        folder = os.path.join(data_dir, size)
        rows = [(r.key, r.ts_ms) for r in click_jobs.click_events(spark, folder).collect()]
        same(click_jobs.search_bursts(spark, folder).collect(), rows)
    assert search_bursts(events_df(spark, [])).count() == 0
