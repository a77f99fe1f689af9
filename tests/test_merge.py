"""Keyed merges: cost of a small batch, reruns and compaction."""

from innkeep.operators.merge import compact, merge_latest, read_merged

COLUMNS = "k long, at int, v string"


def _rows(frame):
    return sorted(map(tuple, frame.collect()))


def test_small_batch_leaves_stored_files_alone(spark, scratch):
    target = f"{scratch}/current"
    first = spark.range(1000).selectExpr("id k", "1 at", "'old' v").selectExpr("k", "at", "v")
    merge_latest(target, first, ["k"], "at")
    before = set(spark.read.parquet(target).inputFiles())
    batch = spark.createDataFrame([(5, 2, "new"), (5, 3, "newest"), (7, 0, "late")], COLUMNS)
    merge_latest(target, batch, ["k"], "at")
    stored = spark.read.parquet(target)
    assert before < set(stored.inputFiles()) and stored.count() == 1002
    current = read_merged(spark, target, batch.schema, ["k"], "at")
    changed = current.where("v <> 'old'")
    assert current.count() == 1000 and _rows(changed) == [(5, 3, "newest")]


def test_rerun_and_compaction_change_no_row(spark, scratch):
    batch = spark.createDataFrame([(1, 1, "a"), (1, 2, None), (None, 1, "b"), (2, None, "c")], COLUMNS)
    expected = {(1, 2, None), (None, 1, "b"), (2, None, "c")}
    for _ in range(2):
        merge_latest(f"{scratch}/t", batch, ["k"], "at")
        assert set(map(tuple, read_merged(spark, f"{scratch}/t", batch.schema, ["k"], "at").collect())) == expected
    compact(spark, f"{scratch}/t", f"{scratch}/u", batch.schema, ["k"], "at")
    stored = spark.read.parquet(f"{scratch}/u")
    assert stored.count() == 3 and set(map(tuple, stored.collect())) == expected


def test_absent_table_reads_as_empty(spark, scratch):
    schema = spark.createDataFrame([], COLUMNS).schema
    assert read_merged(spark, f"{scratch}/none", schema, ["k"], "at").count() == 0
