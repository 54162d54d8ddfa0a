"""Gene-count files: landing, manifest selection and matrix assembly.

A landed count file is a set of ``feature_id -> read_count`` lines. Gene lines
carry a versioned gene id; counter lines (``N_...``, ``__...``) report reads
that were not assigned to a gene. The matrix is kept long:
``(sample_barcode, feature_id, read_count)`` with zeros made explicit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exprflow.session import ensure_checkpoint_dir
from exprflow.tables import sent_if_small

# A gene line: "GX", eleven digits, a dot and a version number.
GENE_ID_PATTERN = r"^GX[0-9]{11}\.[0-9]+$"
# Counter lines start with one of these prefixes.
COUNTER_PREFIXES = ("N_", "__")

# Manifest defaults: open STAR gene counts of one project.
MANIFEST_DEFAULTS = {
    "project_id": "PRJ-MAMM",
    "data_category": "Transcriptome Profiling",
    "data_type": "Gene Expression Quantification",
    "experimental_strategy": "RNA-Seq",
    "workflow_type": "STAR - Counts",
    "access": "open",
}

MANIFEST_COLUMNS = ["file_id", "file_name", "sample_barcode", "project_id", "data_category",
                    "workflow_type", "access", "sample_type", "landed_at"]


def is_gene_line(feature_col: Column) -> Column:
    return feature_col.rlike(GENE_ID_PATTERN)


def is_counter_line(feature_col: Column) -> Column:
    cond = F.lit(False)
    for prefix in COUNTER_PREFIXES:
        cond = cond | feature_col.startswith(prefix)
    return cond


def classify_lines(cells: DataFrame) -> DataFrame:
    """Tag each landed line with ``kind`` (gene, counter, bad) and a ``reason`` for bad lines."""
    fid = F.col("feature_id")
    gene = is_gene_line(fid)
    counter = is_counter_line(fid)
    negative = F.col("read_count") < 0
    reason = (F.when(gene & negative, F.lit("negative read_count"))
              .when(~gene & ~counter, F.lit("unrecognised feature_id")))
    kind = (F.when(reason.isNotNull(), F.lit("bad"))
            .when(gene, F.lit("gene")).otherwise(F.lit("counter")))
    return cells.withColumn("kind", kind).withColumn("reason", reason)


def valid_gene_lines(cells: DataFrame) -> DataFrame:
    """Gene lines without a negative count, repeats included; a null count stays null."""
    lines = cells.filter(is_gene_line(F.col("feature_id"))
                         & (F.col("read_count").isNull() | (F.col("read_count") >= 0)))
    return lines.select("file_id", "project_id", "feature_id", "read_count", "landed_at")


def clean_gene_lines(cells: DataFrame) -> DataFrame:
    """Valid gene lines, one per ``(file_id, feature_id)``."""
    return valid_gene_lines(cells).dropDuplicates(["file_id", "feature_id"])


def counter_lines(cells: DataFrame) -> DataFrame:
    return (cells.filter(is_counter_line(F.col("feature_id")))
            .select("file_id", "project_id", "feature_id", "read_count", "landed_at")
            .dropDuplicates(["file_id", "feature_id"]))


def quarantined_lines(cells: DataFrame) -> DataFrame:
    tagged = classify_lines(cells)
    return (tagged.filter(F.col("kind") == "bad")
            .select("file_id", "project_id", "feature_id", "read_count", "landed_at", "reason")
            .dropDuplicates())


def write_landing(cells: DataFrame, out_dir: str) -> dict[str, str]:
    """Land ``cells`` into three tables under ``out_dir``.

    ``clean`` is partitioned by project and written with dynamic partition
    overwrite, so running the job again (or after a stop part way) replaces the
    partitions it touches instead of appending a second copy.
    """
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in ("clean", "counters", "quarantine")}
    # Hashing on the file as well spreads a large project over many writer tasks.
    (clean_gene_lines(cells).repartition("project_id", "file_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("project_id").parquet(paths["clean"]))
    (counter_lines(cells).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("project_id").parquet(paths["counters"]))
    quarantined_lines(cells).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def read_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("file_id", "project_id", "feature_id", "read_count",
                                           "landed_at")


def _matches(col: str, value) -> Column:
    """Case- and white-space-insensitive match of a column to one value or a list."""
    norm = F.lower(F.trim(F.col(col)))
    if isinstance(value, (list, tuple, set)):
        return norm.isin([str(v).strip().lower() for v in value])
    return norm == str(value).strip().lower()


def manifest_query(files: DataFrame, project_id="PRJ-MAMM",
                   data_category=MANIFEST_DEFAULTS["data_category"],
                   data_type=MANIFEST_DEFAULTS["data_type"],
                   experimental_strategy=MANIFEST_DEFAULTS["experimental_strategy"],
                   workflow_type=MANIFEST_DEFAULTS["workflow_type"],
                   access=MANIFEST_DEFAULTS["access"],
                   sample_types: Sequence[str] | None = None) -> DataFrame:
    """Select count files from the manifest; ``None`` for a parameter means any value."""
    cond = F.lit(True)
    for col, value in (("project_id", project_id), ("data_category", data_category),
                       ("data_type", data_type), ("experimental_strategy", experimental_strategy),
                       ("workflow_type", workflow_type), ("access", access),
                       ("sample_type", sample_types)):
        if value is not None:
            cond = cond & _matches(col, value)
    return (files.filter(cond)
            .withColumn("data_category", F.trim("data_category"))
            .withColumn("sample_type", F.trim("sample_type"))
            .select(*MANIFEST_COLUMNS)
            .dropDuplicates(["file_id"]))


def choose_sample_files(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per sample, the latest landed listed file; ties go to the larger file id.

    The window is partitioned by sample: each partition holds that sample's
    few files, so no task sees more than one sample's history.
    """
    cand = manifest.join(landed_files.select("file_id").distinct(), "file_id", "left_semi")
    w = Window.partitionBy("sample_barcode").orderBy(F.col("landed_at").desc(),
                                                      F.col("file_id").desc())
    return (cand.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn"))


def unlanded_samples(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Samples whose latest listed file has no landed lines (report, one row per sample)."""
    w = Window.partitionBy("sample_barcode").orderBy(F.col("landed_at").desc(),
                                                      F.col("file_id").desc())
    latest = manifest.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    missing = latest.join(landed_files.select("file_id").distinct(), "file_id", "left_anti")
    chosen = choose_sample_files(manifest, landed_files).select(
        "sample_barcode", F.col("file_id").alias("fallback_file_id"))
    return (missing.select("sample_barcode", "project_id", "file_id", "landed_at")
            .join(chosen, "sample_barcode", "left"))


def densify(lines: DataFrame, samples: DataFrame, universe_lines: DataFrame | None = None,
            fill=0) -> DataFrame:
    """Long matrix over every sample and every gene of the universe.

    ``lines``: ``(file_id, feature_id, read_count)``; repeated lines count once.
    ``samples``: ``(sample_barcode, project_id, file_id)``, one row per sample.
    ``universe_lines``: lines whose features form the gene universe (default ``lines``).

    The result has a row for each sample and gene. Only the lines travel, once, dealt
    by file: they give the cells that landed, and each file's list of lines tells
    which genes of the universe it lacks. No list is longer than the genome. A missing
    line becomes ``fill``; a null count stays null.
    """
    facts = F.broadcast(samples.select("sample_barcode", "project_id", "file_id"))
    columns = ["sample_barcode", "project_id", "feature_id", "file_id", "read_count"]
    # Both uses below need the same columns of the dealt lines, so that Spark shuffles them once for both.
    dealt = (lines.select("file_id", "feature_id", "read_count").filter(F.col("feature_id").isNotNull())
             .repartition("file_id").dropDuplicates(["file_id", "feature_id"]))
    landed = dealt.join(facts, "file_id")
    universe = ((universe_lines if universe_lines is not None else lines)
                .select("feature_id").distinct().agg(F.collect_list("feature_id").alias("_genes")))
    held = (dealt.groupBy("file_id").agg(F.collect_list(F.struct("feature_id", "read_count")).alias("_lines"))
            .select("file_id", F.col("_lines.feature_id").alias("_has")))
    bare = (samples.select("file_id").join(lines.filter(F.col("feature_id").isNotNull()).select("file_id").distinct(), "file_id", "left_anti")
            .select("file_id", F.array().cast("array<string>").alias("_has")))
    lacking = (held.unionByName(bare).join(facts, "file_id").crossJoin(F.broadcast(universe))
               .withColumn("feature_id", F.explode(F.array_except("_genes", "_has"))).withColumn("read_count", F.lit(fill)))
    return (landed.select(*columns).unionByName(lacking.select(*columns))
            .withColumn("read_count", F.col("read_count").cast("bigint")))


def matrix_samples(files: DataFrame, cells: DataFrame, **manifest_args) -> DataFrame:
    """The samples of the count matrix, each with its project and chosen file (see :func:`assemble_count_matrix`).

    They are chosen once and kept, so that what a matrix does with its lines has one plan.
    """
    manifest_args.setdefault("project_id", None)
    ensure_checkpoint_dir(cells.sparkSession)
    return (choose_sample_files(manifest_query(files, **manifest_args), cells)
            .select("sample_barcode", "project_id", "file_id").checkpoint())


def assemble_count_matrix(files: DataFrame, cells: DataFrame, projects=None,
                          **manifest_args) -> DataFrame:
    """Long sample-by-gene count matrix from the chosen file of each sample.

    ``manifest_args`` go to :func:`manifest_query` (by default any project).
    ``projects`` restricts the samples produced; the gene universe is still
    every gene of every chosen file, so a project's rows are the same as in
    the full matrix. Of other projects' files only the distinct genes travel.
    """
    samples = matrix_samples(files, cells, **manifest_args)
    lines = (cells.filter(is_gene_line(F.col("feature_id"))).select("file_id", "feature_id", "read_count")
             .join(samples.select("file_id"), "file_id", "left_semi"))
    own = lines
    if projects is not None:
        samples = samples.filter(F.col("project_id").isin(list(projects)))
        own = lines.join(samples.select("file_id"), "file_id", "left_semi")
    return densify(own, samples, universe_lines=lines)


def bind_full_outer(lines: DataFrame) -> DataFrame:
    """One row per (feature, file) over every feature of any file: value or null."""
    files = lines.select(F.col("file_id").alias("sample_barcode"), F.lit(None).cast("string")
                         .alias("project_id"), "file_id").distinct()
    dense = densify(lines.select("file_id", "feature_id", "read_count"), files, fill=None)
    return dense.select("feature_id", "file_id", "read_count")


def write_count_matrix(matrix: DataFrame, path: str) -> None:
    """Write the long matrix partitioned by project (dynamic overwrite: reruns are safe).

    Rows are hashed on project and sample, so a project holding a large share
    of the samples is written by many tasks, each producing one file in the
    project's folder.
    """
    (matrix.repartition("project_id", "sample_barcode").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("project_id").parquet(path))


def matrix_lines(files: DataFrame, cells: DataFrame, before=None, since=None) -> DataFrame:
    """The chosen files' gene lines as a sparse table, optionally for a landing window.

    Columns: ``sample_barcode, project_id, file_id, landed_at, feature_id, read_count``.
    A chosen file without gene lines has one row without a feature. Only the lines of
    chosen files travel, once, dealt by file: copies of a line lie in the same file.
    """
    manifest = manifest_query(files, project_id=None)
    if before is not None:
        manifest = manifest.filter(F.col("landed_at") < F.lit(before).cast("timestamp"))
    if since is not None:
        manifest = manifest.filter(F.col("landed_at") >= F.lit(since).cast("timestamp"))
    ensure_checkpoint_dir(cells.sparkSession)
    chosen = choose_sample_files(manifest, cells).select("sample_barcode", "project_id", "file_id", "landed_at").checkpoint()
    lines = (cells.filter(is_gene_line(F.col("feature_id")))
             .select("file_id", "feature_id", "read_count")
             .join(sent_if_small(chosen.select("file_id")), "file_id", "left_semi")
             .repartition("file_id").dropDuplicates(["file_id", "feature_id"]))
    return chosen.join(lines, "file_id", "left")


def upsert_matrix_lines(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of newly landed files into the stored matrix lines.

    Per sample the latest file (ties: larger file id) wins and replaces every
    line of the older file; samples without a newer file keep their lines.
    Files that the table already holds add nothing, so merging the same batch again
    yields the same table. Both tables hold each line once (see :func:`matrix_lines`);
    only the list of files is compared, and the lines stay where they are.
    """
    cols = ["sample_barcode", "project_id", "file_id", "landed_at", "feature_id", "read_count"]
    held = sent_if_small(current.select("sample_barcode", "file_id").distinct())
    both = current.select(*cols).unionByName(batch.select(*cols).join(held, ["sample_barcode", "file_id"], "left_anti"))
    heads = both.select("sample_barcode", "file_id", "landed_at").distinct()
    w = Window.partitionBy("sample_barcode").orderBy(F.col("landed_at").desc(),
                                                      F.col("file_id").desc())
    winners = heads.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "sample_barcode", "file_id")
    return both.join(sent_if_small(winners), ["sample_barcode", "file_id"], "left_semi")


def densify_lines(lines: DataFrame) -> DataFrame:
    """Dense long matrix from stored matrix lines (see :func:`matrix_lines`)."""
    samples = lines.select("sample_barcode", "project_id", "file_id").distinct()
    return densify(lines.select("file_id", "feature_id", "read_count"), samples)
