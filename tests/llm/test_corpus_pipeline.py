import random

import corpus_pipeline


def test_each_stage_does_its_work(spark, scratch):
    """The texts, insults and the password are made up for this test."""
    r = random.Random(6)
    word = lambda: "".join(r.choice("aeioklmnrst") for _ in range(r.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, prose(80) + (" you idiot" if i % 4 == 0 else "")) for i in range(200)]
    labels = [(i, int(i % 4 == 0)) for i, _ in rows]
    shared = "This line is shared by many documents"
    first = prose(100)
    rows += [(1001, first), (1002, first + " more"), (1003, f"{shared}\n{prose(30)}"), (1004, f"{shared}\n{prose(30)}"), (1005, f"{prose(9)}\n{shared}")]
    rows += [(1007, "password = abcdefgh99 " + prose(40)), (1008, None), (1009, "")]
    docs = [(i, t, "en", "s", len(t or "")) for i, t in rows]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs, seen = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{k}")
        docs = spark.read.parquet(f"{scratch}/{k}")
        assert k == 4 or docs.columns == columns, name
        seen.append({r.doc_id: getattr(r, "text", None) for r in docs.collect()})
    toxic, lines, near, secrets, packed = seen
    assert not [i for i in range(200) if (i in toxic) == (i % 4 == 0)] and {i for i, _ in rows if i > 1000} <= toxic.keys()
    assert lines.keys() == toxic.keys() and [i for i in lines if shared in (lines[i] or "")] == [1005]
    assert lines.keys() - near.keys() == {1002}
    assert secrets.keys() == near.keys() and secrets[1007].startswith("[secret] ")
    assert packed.keys() == secrets.keys()


def test_run_on_whole_and_empty_tables(spark, scratch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    for name, rows in {"some": [(i, f"text number {i} of a small table", "en", "s", 9) for i in range(30)], "none": []}.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}/documents.parquet")
        spark.createDataFrame([(r[0], 0) for r in rows], "doc_id long, toxic int").write.parquet(f"{scratch}/{name}/labels.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        assert {r.doc_id for r in packed.collect()} == {r[0] for r in rows}
