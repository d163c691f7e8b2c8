from pyspark.sql import functions as F

from searchtrends.sources.sinks import merge_by_key, store_new_rows

SCHEMA = "click_id long, query string"


def test_merge_is_idempotent_and_batch_order_free(spark):
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (4, "d"), (4, "d")]
    updates = spark.createDataFrame(rows, SCHEMA)
    empty = spark.createDataFrame([], SCHEMA)
    once = merge_by_key(empty, updates, "click_id")
    twice = merge_by_key(once, updates, "click_id")
    first, second = updates.where("click_id <= 2"), updates.where("click_id > 2")
    split = merge_by_key(merge_by_key(empty, second, "click_id"), first, "click_id")
    want = sorted(set(rows))
    assert sorted(once.collect()) == want
    assert sorted(twice.collect()) == want
    assert sorted(split.collect()) == want


def test_stored_rows_are_kept_once_in_any_split_and_rerun(spark, scratch):
    rows = [(1, "2026-03-02"), (2, "2026-03-02"), (2, "2026-03-02"), (3, "2026-03-05"), (4, None), (4, None), (None, None)]
    updates = spark.createDataFrame(rows, "click_id long, day string")
    want = sorted(set(rows), key=str)
    for name, parts in {"whole": [updates, updates], "split": [updates.where("click_id > 1"), updates, updates.limit(2)]}.items():
        for part in parts:
            table = store_new_rows(part, f"{scratch}/{name}", "click_id", F.to_date("day"))
        assert sorted(map(tuple, table.collect()), key=str) == want


def test_merge_replaces_changed_rows(spark):
    target = spark.createDataFrame([(1, "old"), (2, "keep")], SCHEMA)
    merged = merge_by_key(target, spark.createDataFrame([(1, "new"), (3, "add")], SCHEMA), "click_id")
    assert sorted(tuple(r) for r in merged.collect()) == [(1, "new"), (2, "keep"), (3, "add")]
