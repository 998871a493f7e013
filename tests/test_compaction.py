"""Packing of small files: sizes, restarts, and that no row is lost or doubled."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.fixtures import transactions, ts
from txlens.plans import catalog, jobs
from txlens.sources import compaction
from txlens.sources.writers import write_dataset

ROWS = "drop_id long, landed_at timestamp, filler string"


def arrivals(spark, numbers, rows=40):
    """Made-up rows that do not compress, so that files have a size to speak of."""
    made = spark.range(0, len(numbers) * rows, 1, 4).withColumn("at", (F.col("id") / rows).cast("int"))
    number = F.element_at(F.array(*map(F.lit, numbers)), F.col("at") + 1).cast("long")
    landed = F.timestamp_seconds(number * 3600)
    filler = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(8)), lambda i: F.sha2(F.concat_ws(" ", "id", number, i), 256)), "")
    return made.select(number.alias("drop_id"), landed.alias("landed_at"), filler.alias("filler"))


def bag(df):
    return Counter(map(tuple, df.collect()))


def current(spark, root):
    return [row["bytes"] for row in compaction._newest_list(spark, root)[0].where("current").collect()]


def test_arrivals_are_packed_once_and_small_files_again(spark, scratch):
    schema = arrivals(spark, [1]).schema
    first, second = arrivals(spark, list(range(30))), arrivals(spark, [30, 31, 32])
    compaction.leave_arrivals(first, scratch, ["drop_id", "landed_at"])
    assert compaction.file_sizes(spark.read.schema(schema).parquet(f"{scratch}/arrivals")).count() == 30
    target = 200_000
    assert compaction.pack(spark, scratch, schema, target) == 30
    sizes = current(spark, scratch)
    assert max(sizes) <= 2 * target and len(sizes) <= -(-sum(sizes) // (target // 2)) and len(sizes) > 1
    assert bag(compaction.read_packed(spark, scratch, schema).drop("file_no")) == bag(first)
    numbers = {row.file_no for row in compaction.read_packed(spark, scratch, schema).select("file_no").collect()}
    assert numbers == set(range(1, len(sizes) + 1))
    # Nothing new: nothing changes. An arrival that is written again is known.
    compaction.leave_arrivals(arrivals(spark, [3]), scratch, ["drop_id", "landed_at"])
    assert compaction.pack(spark, scratch, schema, target) == 0
    compaction.leave_arrivals(second, scratch, ["drop_id", "landed_at"])
    assert compaction.pack(spark, scratch, schema, target) >= 3
    assert bag(compaction.read_packed(spark, scratch, schema).drop("file_no")) == bag(first.union(second))


@pytest.mark.parametrize("cut_off_in", ["packed", "lists"])
def test_a_run_that_is_cut_off_changes_nothing(spark, scratch, monkeypatch, cut_off_in):
    rows = arrivals(spark, [1, 2, 3])
    compaction.leave_arrivals(rows, scratch, ["drop_id", "landed_at"])

    def stop(df, path, *rest):
        if f"/{cut_off_in}/" in path:
            df.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(path)
            raise KeyboardInterrupt
        return write_dataset(df, path, *rest)

    monkeypatch.setattr(compaction, "write_dataset", stop)
    with pytest.raises(KeyboardInterrupt):
        compaction.pack(spark, scratch, rows.schema)
    monkeypatch.undo()
    assert compaction.pack(spark, scratch, rows.schema) == 3
    assert bag(compaction.read_packed(spark, scratch, rows.schema).drop("file_no")) == bag(rows)


def test_the_split_leaves_few_rejected_files(spark, scratch):
    rows = transactions(spark, [(i, 1, "c", ts("2025-01-01"), 1.0, "r", "x", "Lost") for i in range(64)])
    jobs.split_and_write(rows.repartition(8), f"{scratch}/split")
    rejected = jobs.read_side(spark, f"{scratch}/split", "rejected")
    assert rejected.count() == 64
    assert rejected.select(F.input_file_name()).distinct().count() == 1


def test_wrong_types_are_reported_and_do_not_stop_the_report(spark, scratch):
    rows = [("1", "14.42", "Success"), ("2", "abc", "Success"), ("3", None, "Lost")]
    stored = spark.createDataFrame(rows, "user_id string, purchase_amount string, transaction_status string")
    stored.withColumn("region", F.array("user_id")).write.parquet(f"{scratch}/purchases.parquet")
    report = {row.column_name: row for row in catalog.quality_report_job(spark, scratch).collect()}
    assert (report["purchase_amount"].actual_type, report["purchase_amount"].matches) == ("string", False)
    assert report["purchase_amount"].null_count == 1
    assert report["region"].actual_type == "array<string>"
    assert report["city"].actual_type is None
