from collections import defaultdict

from searchtrends.llm.line_dedup import dedup_lines

WHITE = " \t\n\x0b\f\r"
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def cleaned(rows):
    """Lines before, lines dropped and text left for each row, by comparing plain strings."""
    key = lambda line: line.strip(WHITE).translate(ASCII_LOWER)
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key(line)) >= 20:
                holders[key(line)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def test_shared_lines_stay_in_the_last_document_only(spark):
    notice, accents = "Subscribe to our newsletter today", "ÉÉÉÉÉ Ünterstützung für ÄLLE"
    rows = [
        (1, f"first\n{notice}\nend"), (2, f" {notice.upper()} \n{notice}\n\n"), (3, f"{notice}\t\r\n x"), (4, notice),
        (5, accents), (6, accents.lower()), (7, f"{accents}\n{accents}"), (8, f"\x0b{accents.replace('FÜR', 'für')}"), (9, accents),
        (10, None), (11, ""), (12, "\n\n"), (13, "x" * 19 + "\n" + "y" * 20), (14, "x" * 19 + "\n" + "y" * 20), (15, "x" * 19 + "\n" + "Y" * 20),
        (16, "line that two documents hold"), (17, "line that two documents hold"), (17, "line that two documents hold"),
        (None, notice), (18, "\xa0" + notice), (19, "a very long line " * 20_000), (20, "a very long line " * 20_000), (21, "a very long line " * 20_000),
        (22, "😀" * 19), (23, "😀" * 19), (24, "😀" * 19), (25, "😀" * 20), (26, "😀" * 20), (27, "😀" * 20),
    ]
    docs = spark.createDataFrame([(t, i, 1) for i, t in rows], "text string, doc_id long, n_lines_before int").repartition(3)
    found = dedup_lines(docs)
    assert found.columns == ["text", "doc_id", "n_lines_before", "n_lines", "n_dropped"]
    assert sorted(((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in found.collect()), key=str) == cleaned(rows)


def test_columns_may_have_any_names(spark):
    line = "a line that three documents hold"
    docs = spark.createDataFrame([(i, line, 7, 8, 9) for i in range(3)], "doc_id long, text string, n_lines int, shared int, doc int")
    assert sorted(map(tuple, dedup_lines(docs, counts=False).collect())) == [(0, "", 7, 8, 9), (1, "", 7, 8, 9), (2, line, 7, 8, 9)]
    counted = dedup_lines(docs)
    assert counted.columns == ["doc_id", "text", "shared", "doc", "n_lines", "n_dropped"]
    assert sorted(map(tuple, counted.collect())) == [(0, "", 8, 9, 1, 1), (1, "", 8, 9, 1, 1), (2, line, 8, 9, 1, 0)]


def test_rows_of_a_very_common_line_are_split_among_tasks(spark):
    line = "a line that nearly all documents hold"
    rows = spark.range(40_000).selectExpr("id AS doc_id", f"IF(id % 5 = 0, concat('one line of its own ', id), '{line}') AS text")
    low = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in low.items():
        spark.conf.set(name, value)
    try:
        cleaned = dedup_lines(rows.repartition(8))
        assert sum(r.n_dropped for r in cleaned.collect()) == 31_999
        assert "skew=true" in cleaned._jdf.queryExecution().executedPlan().toString()
    finally:
        for name in low:
            spark.conf.unset(name)


def test_empty_table(spark):
    assert dedup_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
