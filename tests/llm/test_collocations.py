import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from searchtrends.llm import collocations as module
from searchtrends.llm.collocations import collocations


def plain(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found, often = [], {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if (q := p[i:j]) != p and a >= f[q]}
        for p, a in often.items():
            if p not in hidden:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_equals_counting_every_phrase(spark):
    r = random.Random(6)
    words = ["The", "the", "of", "é", "É", "ab\xa0c", "x" * 30, "new", "york", "city", "a", "b", "und", "\U0001f600", "ｚ"]
    rows = [(None, None), ("en", ""), ("en", " . , "), ("de", "once only here"), ("en", "new york city hall " * 3000)]
    for _ in range(300):
        text = "".join(r.choice([*words, "New York City", "of the"]) + r.choice([" ", " ", "  ", "\t", ", ", ".\n", "\x0b"]) for _ in range(r.randint(0, 60)))
        rows.append((r.choice(["en", "en", "de", None]), text))
    rows += rows[10:14]
    docs = spark.createDataFrame([(t, l, 1, "x") for l, t in rows], "text string, lang string, n int, words string").repartition(5)
    for least, top in ((5, 2000), (20, 7)):
        assert sorted(map(tuple, collocations(docs, least=least, top=top).collect())) == plain(rows, least, top)


def test_empty_table_and_rare_phrases(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("a b c", "en")], "text string, lang string")).count() == 0


def test_rare_pairs_of_frequent_words_are_left_out_of_the_automata(spark, monkeypatch):
    r = random.Random(8)
    words = [f"w{i}" for i in range(120)]
    rows = [(r.choice(["en", None]), " ".join([*r.choices(words, k=60), "new york city"])) for _ in range(300)]
    rows += [("en", "new york " * 200), (None, None)]
    sizes, by_bucket = [], module.by_bucket

    def watched(built):
        if "word2" in built.columns:
            sizes.append(built.agg(F.sum(F.size("word2"))).first()[0])
        return by_bucket(built)

    monkeypatch.setattr(module, "by_bucket", watched)
    docs = spark.createDataFrame([(t, l) for l, t in rows], "text string, lang string").repartition(3)
    assert sorted(map(tuple, collocations(docs, least=50).collect())) == plain(rows, 50, 2000)
    assert 0 < sum(sizes) < 200  # some 10,000 different pairs occur, nearly all of them once or twice
