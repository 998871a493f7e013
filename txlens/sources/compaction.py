"""Few files of a set size instead of many small ones.

Arrivals leave one small file each under ``<root>/arrivals``. :func:`pack`
gathers them into files of the target size under ``<root>/packed`` and then
writes a list of all files under ``<root>/lists``. The newest complete list
says what belongs to the dataset, so a run that is cut off changes nothing, and
the next one starts from the same files. Packed files that are large enough are
never written again, and replaced ones are left for their owner to delete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txlens.session import new_run_folder
from txlens.sources.writers import write_dataset

TARGET_BYTES = 128 << 20
LIST_SCHEMA = "file string, bytes long, arrival string, current boolean"


def file_sizes(rows: DataFrame) -> DataFrame:
    """(file, bytes) of the non-empty files that a table is read from."""
    return rows.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("bytes")).distinct()


def files_needed(total_bytes: int, target_bytes: int = TARGET_BYTES) -> int:
    """How many files hold this much without exceeding the target."""
    return max(1, -(-total_bytes // target_bytes))


def repack_folder(spark: SparkSession, folder: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> bool:
    """Rewrite a folder if most of its files are under half the target; whether it was.

    For output that the calling job has just written and can write again.
    """
    rows = spark.read.schema(schema).parquet(folder)
    files, total = file_sizes(rows).agg(F.count("*"), F.sum("bytes")).first()
    if files <= files_needed(total or 0, target_bytes // 2):
        return False
    # A folder cannot be replaced while it is read.
    copy = write_dataset(rows, new_run_folder(spark, "repack"))
    write_dataset(spark.read.schema(schema).parquet(copy).repartition(files_needed(total, target_bytes)), folder)
    return True


def leave_arrivals(rows: DataFrame, root: str, keys: list[str]) -> None:
    """Write the rows of each arrival, named by its ``keys``, as a file of its own.

    An arrival that is written again replaces its file.
    """
    numbers = [F.unix_micros(key) if rows.schema[key].dataType.typeName() == "timestamp" else F.col(key) for key in keys]
    named = rows.withColumn("arrival", F.concat_ws("-", *numbers))
    writer = named.repartition("arrival").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("arrival").parquet(f"{root}/arrivals")


def pack(spark: SparkSession, root: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Pack new arrivals and small packed files; the number of files that were replaced.

    Run one packer at a time. Each arrival is taken once, by name, even if its
    file is written again later.
    """
    known, number = _newest_list(spark, root)
    arrived = file_sizes(spark.read.schema(schema).parquet(f"{root}/arrivals")).withColumn(
        "arrival", F.regexp_extract("file", "/arrival=([^/]+)/", 1)
    )
    fresh = arrived.join(known.select("arrival"), "arrival", "left_anti").collect()
    small = known.where(F.col("current") & (F.col("bytes") < target_bytes // 2)).collect()
    if not fresh and len(small) < 2:
        return 0
    replaced = [*fresh, *small]
    rows = spark.read.schema(schema).parquet(*(row["file"] for row in replaced))
    total = sum(row["bytes"] for row in replaced)
    while True:
        folder = f"{root}/packed/{uuid.uuid4().hex}"
        # Dealt out evenly, since one arrival may have most of the rows.
        write_dataset(rows.repartition(files_needed(total, target_bytes)), folder)
        rows = spark.read.schema(schema).parquet(folder)
        written = file_sizes(rows).collect()
        before, total = total, sum(row["bytes"] for row in written)
        # Small files take more room than their rows do in a large one, so the first guess can be too high.
        if files_needed(total, target_bytes) >= files_needed(before, target_bytes):
            break
    gone = {row["file"] for row in small}
    entries = [(row["file"], row["bytes"], row["arrival"], row["current"] and row["file"] not in gone) for row in known.collect()]
    entries += [(row["file"], row["bytes"], row["arrival"], False) for row in fresh]
    entries += [(row["file"], row["bytes"], None, True) for row in written]
    write_dataset(spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1), f"{root}/lists/{number + 1}")
    return len(replaced)


def read_packed(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The packed rows with ``file_no``, which numbers their files from 1."""
    known, _ = _newest_list(spark, root)
    files = [row["file"] for row in known.where("current").orderBy("file").collect()]
    if not files:
        return spark.createDataFrame([], schema).withColumn("file_no", F.lit(0))
    numbers = known.where("current").select(
        F.col("file").alias("listed"), F.row_number().over(Window.orderBy("file")).alias("file_no")
    )
    rows = spark.read.schema(schema).parquet(*files).withColumn("file", F.col("_metadata.file_path"))
    return rows.join(numbers, F.col("file") == F.col("listed")).select(*schema.names, "file_no")


def _newest_list(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The last complete list, and the highest number that any list has."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/lists/*")
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    numbers = sorted(int(status.getPath().getName()) for status in files.globStatus(path) or [])
    done = [n for n in numbers if files.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{root}/lists/{n}/_SUCCESS"))]
    if not done:
        return spark.createDataFrame([], LIST_SCHEMA), max(numbers, default=0)
    return spark.read.schema(LIST_SCHEMA).parquet(f"{root}/lists/{done[-1]}"), numbers[-1]
