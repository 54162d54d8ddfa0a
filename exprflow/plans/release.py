"""A validated dataset of counts, sample facts and gene annotation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.operators.matrix import key_alignment
from exprflow.plans.common import count_matrix, table
from exprflow.plans.counts import COUNT_MATRIX_SQL
from exprflow.session import ensure_checkpoint_dir, shared_dir
from exprflow.sources.counts import is_gene_line, manifest_query


def dataset_release_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each sample of the count matrix: what is known of it and whether it can be analysed.

    A sample can be if it has no null and no negative count, and some reads.
    Writes the tables ``samples`` (the returned rows), ``cells`` (of usable
    samples) and ``features`` (the genes of ``cells``), and the reports
    ``left_out`` and ``unannotated``. Raises an error if the keys of the three
    tables do not agree.
    """
    ensure_checkpoint_dir(spark)
    out = shared_dir(spark, "release")
    matrix = count_matrix(spark, folder).checkpoint()
    reads = F.col("read_count")
    stats = matrix.groupBy("sample_barcode", "project_id", "file_id").agg(
        F.count_if(reads > 0).alias("n_detected"), F.count_if(reads.isNull()).alias("n_null"),
        F.count_if(reads < 0).alias("_negative"), F.coalesce(F.sum(reads), F.lit(0)).alias("lib_size"))

    unassigned = (table(spark, folder, "count_cells").where(~is_gene_line(F.col("feature_id")))
                  .join(stats.select("file_id"), "file_id", "left_semi").dropDuplicates(["file_id", "feature_id"])
                  .groupBy("file_id").agg(F.sum("read_count").alias("_unassigned")))
    types = manifest_query(table(spark, folder, "count_files"), project_id=None).select("file_id", F.lower("sample_type").alias("sample_type"))
    design = (table(spark, folder, "sample_design").groupBy("sample_barcode")
              .agg(F.max(F.struct(F.lower("condition").alias("condition"), "time_label")).alias("_design")))
    usable = (F.col("n_null") == 0) & (F.col("_negative") == 0) & (F.col("lib_size") > 0)
    described = (stats.join(unassigned, "file_id", "left").join(types, "file_id", "left").join(design, "sample_barcode", "left")
                 .select("sample_barcode", "project_id", "file_id", "sample_type", "_design.condition", "_design.time_label",
                         "n_detected", "n_null", "lib_size",
                         F.try_divide("lib_size", F.col("lib_size") + F.coalesce("_unassigned", F.lit(0))).alias("assigned_share"),
                         usable.alias("usable"), "_negative"))
    described = described.checkpoint()
    samples = described.drop("_negative")
    samples.write.parquet(f"{out}/samples")
    reason = F.when(F.col("n_null") > 0, "missing counts").when(F.col("_negative") > 0, "negative counts").otherwise("no reads")
    described.where("not usable").select("sample_barcode", reason.alias("reason")).write.parquet(f"{out}/left_out")

    chosen = samples.where("usable").select("sample_barcode")
    (matrix.join(chosen, "sample_barcode", "left_semi").select("sample_barcode", "feature_id", "read_count")
     .write.parquet(f"{out}/cells"))
    cells = spark.read.parquet(f"{out}/cells")
    facts = table(spark, folder, "gene_annotation").groupBy("feature_id").agg(F.min(F.struct("symbol", "hgnc_symbol", "biotype")).alias("_facts"))
    (cells.select("feature_id").distinct().join(facts, "feature_id", "left")
     .select("feature_id", F.col("_facts").isNotNull().alias("annotated"), "_facts.*").write.parquet(f"{out}/features"))
    features = spark.read.parquet(f"{out}/features")
    features.where("not annotated").select("feature_id").write.parquet(f"{out}/unannotated")

    apart = (key_alignment(cells.select(F.col("sample_barcode").alias("key")), chosen.select(F.col("sample_barcode").alias("key")), "samples")
             .unionByName(key_alignment(cells.select(F.col("feature_id").alias("key")), features.select(F.col("feature_id").alias("key")), "features"))
             .where("status != 'both' and n > 0").collect())
    if apart:
        raise ValueError(f"keys of the written tables do not agree: {apart}")
    return samples


#: The returned rows in plain SQL, over the landed tables registered as views under their names.
DATASET_RELEASE_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL}),
s AS (SELECT sample_barcode, project_id, file_id, count(*) FILTER (WHERE read_count > 0) AS n_detected,
             count(*) FILTER (WHERE read_count IS NULL) AS n_null, min(read_count) AS least,
             coalesce(sum(read_count), 0)::BIGINT AS lib_size FROM m GROUP BY ALL),
c AS (SELECT file_id, sum(read_count) AS total
      FROM (SELECT DISTINCT file_id, feature_id, read_count FROM count_cells) GROUP BY file_id),
t AS (SELECT DISTINCT file_id, lower(trim(sample_type)) AS sample_type FROM count_files),
d AS (SELECT DISTINCT sample_barcode, lower(condition) AS condition, time_label FROM sample_design)
SELECT s.sample_barcode, project_id, s.file_id, sample_type, condition, time_label, n_detected, n_null, lib_size,
       lib_size / nullif(total, 0) AS assigned_share,
       n_null = 0 AND coalesce(least, 0) >= 0 AND lib_size > 0 AS usable
FROM s LEFT JOIN c ON c.file_id = s.file_id LEFT JOIN t ON t.file_id = s.file_id
LEFT JOIN d ON d.sample_barcode = s.sample_barcode
"""
