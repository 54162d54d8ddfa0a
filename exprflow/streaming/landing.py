"""Landing of count-file lines as a Structured Streaming job.

Count-file lines arrive as parquet drops in a folder. The stream reads them
oldest first and lands every micro-batch into three tables under ``out_dir``:

* ``clean``: valid gene lines, one row per ``(file_id, feature_id)``;
* ``counters``: counter lines, one row per ``(file_id, feature_id)``;
* ``quarantine``: bad lines with a reason.

Each table is partitioned by ``batch``, the micro-batch id. A batch writes
only its own partition, in overwrite mode, so a batch replayed after a crash
(between the write and the commit of the offsets) replaces its own output
instead of adding a second copy. A file delivered again in a later batch adds
nothing: the batch's lines are anti-joined with the rows of earlier batches
for the same ``file_id`` values only (partition and key pruning keep that read
proportional to the batch). Late files are accepted whenever they land: there
is no watermark, because landing keeps every valid line.

Library sizes are maintained by the same batches: each batch writes what its
newly landed lines add to every file (``library_deltas``, also by batch id),
and the running table is the sum of those contributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from exprflow.sources.counts import classify_lines

LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.StringType()),
    T.StructField("project_id", T.StringType()),
    T.StructField("feature_id", T.StringType()),
    T.StructField("read_count", T.LongType()),
    T.StructField("landed_at", T.TimestampType()),
])

LINE_COLUMNS = ["file_id", "project_id", "feature_id", "read_count", "landed_at"]

# The landed tables, read with explicit schemas: a batch with no lines of one
# kind leaves its partition without data files, and inference would fail.
LANDED_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("batch", T.LongType())])
QUARANTINE_SCHEMA = T.StructType(LINE_SCHEMA.fields + [T.StructField("reason", T.StringType()),
                                                       T.StructField("batch", T.LongType())])
DELTA_SCHEMA = T.StructType([T.StructField("file_id", T.StringType())]
                            + [T.StructField(c, T.LongType())
                               for c in ("lib_size", "n_genes", "n_null", "counter", "batch")])


def _table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def _earlier_rows(spark: SparkSession, path: str, batch_id: int, files: DataFrame) -> DataFrame | None:
    """Rows of ``path`` written by batches before ``batch_id`` for the given files."""
    if not _table_exists(spark, path):
        return None
    earlier = spark.read.schema(LANDED_SCHEMA).parquet(path)
    return (earlier.filter(F.col("batch") < batch_id)
            .join(files, "file_id", "left_semi")
            .select("file_id", "feature_id"))


def land_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Land one micro-batch (see the module notes); safe to run twice for one id."""
    spark = batch.sparkSession
    tagged = classify_lines(batch.select(*LINE_COLUMNS)).persist()
    files = tagged.select("file_id").distinct()
    landed = {}
    for kind, name in (("gene", "clean"), ("counter", "counters")):
        path = f"{out_dir}/{name}"
        lines = tagged.filter(F.col("kind") == kind).select(*LINE_COLUMNS) \
            .dropDuplicates(["file_id", "feature_id"])
        seen = _earlier_rows(spark, path, batch_id, files)
        if seen is not None:
            lines = lines.join(seen, ["file_id", "feature_id"], "left_anti")
        (lines.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
        landed[name] = (spark.read.schema(LANDED_SCHEMA).parquet(path)
                        .filter(F.col("batch") == batch_id).select(*LINE_COLUMNS))
    (_library_deltas(landed["clean"], landed["counters"])
     .withColumn("batch", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/library_deltas"))
    bad = (tagged.filter(F.col("kind") == "bad")
           .select(*LINE_COLUMNS, "reason").dropDuplicates()
           .withColumn("batch", F.lit(batch_id).cast("long")))
    bad.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out_dir}/quarantine")
    tagged.unpersist()


def start_landing(spark: SparkSession, drops_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int = 1, available_now: bool = True, query_name=None):
    """Start the landing stream over the parquet drops in ``drops_dir``.

    Progress (source offsets and committed batches) lives in
    ``checkpoint_dir``; starting again with the same folder resumes after the
    last committed batch.
    """
    stream = (spark.readStream.schema(LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .option("latestFirst", "false")
              .option("recursiveFileLookup", "true")
              .parquet(drops_dir))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: land_batch(df, bid, out_dir))
              .option("checkpointLocation", checkpoint_dir))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")
    return writer.start()


def landed_table(spark: SparkSession, out_dir: str, name: str = "clean") -> DataFrame:
    """A landed table without its batch column."""
    quarantine = name == "quarantine"
    cols = LINE_COLUMNS + (["reason"] if quarantine else [])
    schema = QUARANTINE_SCHEMA if quarantine else LANDED_SCHEMA
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}").select(*cols)


LIB_COLUMNS = ["file_id", "lib_size", "n_genes", "n_null", "counter"]


def _library_deltas(new_genes: DataFrame, new_counters: DataFrame) -> DataFrame:
    """Per-file contributions of lines landed for the first time in one batch."""
    genes = new_genes.groupBy("file_id").agg(
        F.coalesce(F.sum("read_count"), F.lit(0)).cast("long").alias("lib_size"),
        F.count(F.lit(1)).cast("long").alias("n_genes"),
        F.count_if(F.col("read_count").isNull()).cast("long").alias("n_null"),
        F.lit(0).cast("long").alias("counter"))
    counters = new_counters.groupBy("file_id").agg(
        F.lit(0).cast("long").alias("lib_size"), F.lit(0).cast("long").alias("n_genes"),
        F.lit(0).cast("long").alias("n_null"),
        F.coalesce(F.sum("read_count"), F.lit(0)).cast("long").alias("counter"))
    return genes.unionByName(counters)


def library_sizes_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """Library size, gene lines, null lines and counter total per landed file.

    The landing stream writes, per batch, what its newly landed lines add to
    each file; the running state is the sum over batches (one small row per
    file and batch), exact after any replay because a batch overwrites its own
    contribution.
    """
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{out_dir}/library_deltas")
    return deltas.groupBy("file_id").agg(
        *[F.sum(c).cast("long").alias(c) for c in LIB_COLUMNS[1:]])
