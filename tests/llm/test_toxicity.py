import random

import pytest

from searchtrends.llm.toxicity import ToxicityModel, WordMarks, plain_word


def made_up_rows(n, seed):
    """Invented prose; a third of the rows hold insults, some of them spelled with other characters."""
    r = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ter", "an", "so", "ve", "du", "ri", "pe"]
    word = lambda: "".join(r.choice(syllables) for _ in range(r.randint(1, 4)))
    rows = []
    for i in range(n):
        words, toxic = [word() for _ in range(r.randint(5, 120))], int(r.random() < 0.33)
        for _ in range(toxic * r.randint(1, 4)):
            words.insert(r.randrange(len(words)), r.choice(["idiot", "Moron!", "1diot", "you loser", "SCUM", "grumpfel" + word()]))
        rows.append((i, " ".join(words), toxic))
    return rows


def test_held_out_texts_are_told_apart(spark):
    schema = "doc_id long, text string, toxic int"
    odd = [(None, None, None), (7, "", 2), (8, "x", None)]
    model = ToxicityModel.fit(spark.createDataFrame(made_up_rows(900, 1) + odd, schema))
    rows = made_up_rows(300, 2)
    extra = [(1000, None, 0), (1001, "", 0), (1002, "idiot " * 90_000, 1), (5, rows[5][1], rows[5][2]), (None, "x", 0)]
    docs = spark.createDataFrame([(*r, 0.5) for r in rows + extra], schema + ", features double")
    scored = model.score(docs)
    assert scored.columns == [*docs.columns, "score"]
    found = scored.collect()
    assert len(found) == len(rows) + len(extra) and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.5) == r.toxic for r in found) / len(found) > 0.95


def test_scored_tables_may_be_empty_and_have_any_columns(spark):
    model = ToxicityModel.fit(spark.createDataFrame(made_up_rows(200, 3), "doc_id long, text string, toxic int"))
    docs = spark.createDataFrame([(1, "you idiot", 2, "x")] * 2, "score int, text string, probability int, rawPrediction string")
    scored = model.score(docs)
    assert scored.columns == ["text", "probability", "rawPrediction", "score"]
    assert [tuple(r)[:3] for r in scored.collect()] == [("you idiot", 2, "x")] * 2
    assert model.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.0), ([0] * 5, 0.0), ([1] * 30, 1.0)])
def test_labels_of_one_kind(spark, labels, score):
    rows = [(i, "some text", label) for i, label in enumerate(labels)]
    model = ToxicityModel.fit(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    assert [r.score for r in model.score(spark.createDataFrame([(1, "a")], "doc_id long, text string")).collect()] == [score]


def test_words_are_read_through_disguises():
    assert [plain_word(w) for w in ("1d10t!", "$tup!d", "**LOSER**", "1234", "a-b", "é.")] == ["idiot", "tupid", "loser", "1234", "ab", "é"]
    marks = WordMarks({"idiot": 2.0, "grum-": 1.0}, limit=3)
    few = marks.features("you 1diot and grumpy people here")
    assert few[:2] == [2, 2 / 6] and few[5] == 0.5 and few[9] == 1
    assert marks.features(None) == marks.features(" \n") == [0.0] * len(few)
