import itertools
import math
import random
from fractions import Fraction

import pytest
from conftest import events_df

from searchtrends.operators.rhythm import search_rhythms
from searchtrends.operators.turning import turning_points

DAY, HOUR = 86_400_000, 3_600_000


def line(counts, a, b):
    n, xs, ys = b - a, range(a, b), counts[a:b]
    mx, my = Fraction(sum(xs), n), Fraction(sum(ys), n)
    spread = sum((x - mx) ** 2 for x in xs)
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / spread if spread else Fraction(0)
    return sum((y - my - slope * (x - mx)) ** 2 for x, y in zip(xs, ys)), slope


def best_cut(counts, least=7):
    days = len(counts)
    whole = float(line(counts, 0, days)[0])
    if not whole or days < 2 * least:
        return (days,)
    errors = {(a, b): float(line(counts, a, b)[0]) for a in range(days) for b in range(a + least, days + 1)}
    cuts = []
    for pieces in range(1, days // least + 1):
        for turns in itertools.combinations(range(least, days - least + 1), pieces - 1):
            ends = (0, *turns, days)
            if all(b - a >= least for a, b in zip(ends, ends[1:])):
                cuts.append((sum(errors[p] for p in zip(ends, ends[1:])) + pieces * 3 * math.log(days) * whole / days, pieces, ends[1:]))
    least_total = min(cuts)[0]
    return min((p, e) for t, p, e in cuts if t <= least_total * (1 + 1e-9))[1]


def test_equals_trying_every_cut(spark):
    r, series = random.Random(2), {}
    for i in range(25):
        turn = r.randint(5, 22)
        series[f"k{i}"] = [max(0, round(r.gauss(3 + (2 * x if x < turn else 2 * turn - x) * r.choice([0, 1, 1]), 1.5))) for x in range(29)]
    series |= {"flat": [2] * 29, "steady": list(range(29)), "mirrored": [9] * 7 + [0] * 15 + [9] * 7, "one day": [0] * 9 + [60] + [0] * 19, "rare": [1] * 29}
    rows = [(key, (x + 100) * DAY + i) for key, counts in series.items() for x, n in enumerate(counts) for i in range(n)]
    found = {}
    for p in sorted(turning_points(events_df(spark, rows)).collect(), key=lambda p: (p.key, p.piece)):
        found.setdefault(p.key, []).append(p)
    assert found.keys() == {key for key, counts in series.items() if sum(counts) >= 50}
    for key, pieces in found.items():
        counts, first = series[key], pieces[0].from_day
        ends = [(p.to_day - first).days + 1 for p in pieces]
        assert tuple(ends) == best_cut(counts), key
        assert [p.piece for p in pieces] == list(range(1, len(pieces) + 1))
        for a, b, p in zip([0, *ends], ends, pieces):
            assert p.hits == sum(counts[a:b]) and (p.from_day - first).days == a
            assert p.slope == pytest.approx(float(line(counts, a, b)[1]), rel=1e-9, abs=1e-12)


def test_tables_of_one_day_or_none(spark):
    (only,) = turning_points(events_df(spark, [("a", 5)] * 60)).collect()
    assert (only.piece, only.hits, only.slope, only.from_day) == (1, 60, 0.0, only.to_day)
    assert turning_points(events_df(spark, [])).count() == 0 and search_rhythms(events_df(spark, [])).count() == 0


def test_planted_rhythms_are_found(spark):
    r, rows = random.Random(8), []
    for i in range(400):
        day = r.randrange(0, 70)
        rows.append(("evening", day * DAY + 20 * HOUR + r.randrange(-HOUR, HOUR)))
        rows.append(("saturday", (2 + 7 * (day // 7)) * DAY + r.randrange(DAY)))  # day 2 was a Saturday
        rows.append(("any", r.randrange(0, 70 * DAY)))
    found = {(x.key, x.period): x for x in search_rhythms(events_df(spark, rows + rows[:300])).collect()}
    assert {k for k, x in found.items() if x.regular} == {("evening", "day"), ("saturday", "week")}
    assert abs(found["evening", "day"].peak_ms - 20 * HOUR) < HOUR / 4
    assert abs(found["saturday", "week"].peak_ms - 5.5 * DAY) < DAY / 4
    assert found["any", "week"].instants == len({t for k, t in rows if k == "any"})
    turns = [2 * math.pi * (t % DAY) / DAY for t in {t for k, t in rows if k == "any"}]
    mean = sum(complex(math.cos(a), math.sin(a)) for a in turns) / len(turns)
    assert found["any", "day"].strength == pytest.approx(abs(mean), rel=1e-9)
