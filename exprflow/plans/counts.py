"""Jobs over landed gene-count files: landing, manifest, matrix and matrix-level reports.

Each public function takes ``(spark, folder)`` -- ``folder`` holds the landed
tables as ``<name>.parquet`` -- and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.operators.cohorts import seeded_draw
from exprflow.operators.matrix import (collapse_by_max, complete_features, count_gene_filters,
                                       dataset_shape, feature_summary_stats, frequency,
                                       key_alignment, protein_coding_genes)
from exprflow.plans.common import (PRIMARY_TUMOUR, TUMOUR_PROJECT, count_matrix, table,
                                   with_sample_type)
from exprflow.session import shared_dir
from exprflow.sources.annotation import annotation_scan as scan_annotation
from exprflow.sources.annotation import clean_symbols
from exprflow.sources.annotation import cohort_list_scan as scan_cohort_list
from exprflow.sources.arrays import clean_population
from exprflow.sources.counts import (bind_full_outer, densify_lines,
                                     is_gene_line, manifest_query as select_manifest,
                                     matrix_lines, matrix_samples, read_clean_lines, unlanded_samples,
                                     upsert_matrix_lines, valid_gene_lines, write_count_matrix,
                                     write_landing)
from exprflow.sources.wide_text import write_wide_text

CELL_COLUMNS = ["sample_barcode", "feature_id", "read_count"]


def count_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land count-file lines: clean gene lines by project, counters and quarantine apart.

    The tables are written under the shared checkpoint folder; the returned
    frame is the clean table read back.
    """
    out = shared_dir(spark, "landing")
    paths = write_landing(table(spark, folder, "count_cells"), out)
    return read_clean_lines(spark, paths["clean"])


def manifest_query(spark: SparkSession, folder: str, **params) -> DataFrame:
    """Open STAR count files of the tumour project (see ``sources.counts.manifest_query``)."""
    return select_manifest(table(spark, folder, "count_files"), **params)


def count_matrix_assembly(spark: SparkSession, folder: str) -> DataFrame:
    """Assemble, write partitioned by project, report unlanded samples, return the matrix."""
    files, cells = table(spark, folder, "count_files"), table(spark, folder, "count_cells")
    out = shared_dir(spark, "count-matrix")
    write_count_matrix(count_matrix(spark, folder), f"{out}/matrix")
    unlanded_samples(select_manifest(files, project_id=None), cells) \
        .write.mode("overwrite").parquet(f"{out}/unlanded_samples")
    return spark.read.parquet(f"{out}/matrix").select(
        "sample_barcode", "project_id", "feature_id", "file_id", "read_count")


def count_matrix_upsert(spark: SparkSession, folder: str, cut: str = "2025-06-01") -> DataFrame:
    """Build the matrix from files landed before ``cut``, then merge the later files twice.

    The stored table holds each sample's chosen file's lines; every merge
    writes a new version, replacing whole samples, and the dense matrix is
    generated from the latest version.
    """
    files, cells = table(spark, folder, "count_files"), table(spark, folder, "count_cells")
    out = shared_dir(spark, "matrix-upsert")
    base = matrix_lines(files, cells, before=cut)
    base.write.mode("overwrite").parquet(f"{out}/v0")
    matrix_lines(files, cells, since=cut).write.mode("overwrite").parquet(f"{out}/batch")
    batch = spark.read.parquet(f"{out}/batch")
    current = spark.read.parquet(f"{out}/v0")
    upsert_matrix_lines(current, batch).write.mode("overwrite").parquet(f"{out}/v1")
    replay = upsert_matrix_lines(spark.read.parquet(f"{out}/v1"), batch)
    replay.write.mode("overwrite").parquet(f"{out}/v2")
    return densify_lines(spark.read.parquet(f"{out}/v2")).select(
        "sample_barcode", "project_id", "feature_id", "file_id", "read_count")


def dataset_shape_report(spark: SparkSession, folder: str) -> DataFrame:
    """Samples, genes, cells, null and zero cells of the matrix per project."""
    return dataset_shape(count_matrix(spark, folder))


def key_alignment_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the keys of counts, manifest and annotation line up (both / left only / right only)."""
    cells, files = table(spark, folder, "count_cells"), table(spark, folder, "count_files")
    ann = table(spark, folder, "gene_annotation")
    genes = cells.filter(F.col("feature_id").startswith("GX")).select(F.col("feature_id").alias("key"))
    ann_ids = ann.select(F.col("feature_id").alias("key"))
    unversion = F.regexp_replace(F.col("key"), r"\.[^.]*$", "")
    return (key_alignment(cells.select(F.col("file_id").alias("key")),
                          files.select(F.col("file_id").alias("key")), "files")
            .unionByName(key_alignment(genes, ann_ids, "genes"))
            .unionByName(key_alignment(genes.select(unversion.alias("key")),
                                       ann_ids.select(unversion.alias("key")), "gene_ids")))


def frequency_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sample types among the tumour project's count files; populations among arrays."""
    manifest = select_manifest(table(spark, folder, "count_files"))
    types = frequency(manifest.select("file_id", "sample_type").distinct(),
                      F.lower(F.trim("sample_type")), "sample_type")
    pops = frequency(table(spark, folder, "array_samples"), F.trim("population"), "population")
    return types.unionByName(pops)


def full_outer_bind(spark: SparkSession, folder: str) -> DataFrame:
    """All landed files side by side by gene, null where a file lacks the gene."""
    return bind_full_outer(valid_gene_lines(table(spark, folder, "count_cells")))


def annotation_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Annotation attributes for the genes that occur in the count files, as unique rows."""
    cells = table(spark, folder, "count_cells")
    ids = cells.filter(is_gene_line(F.col("feature_id"))).select("feature_id")
    return scan_annotation(table(spark, folder, "gene_annotation"), ids=ids)


def cohort_list_scan(spark: SparkSession, folder: str, list_name: str = "tnbc") -> DataFrame:
    return scan_cohort_list(table(spark, folder, "cohort_lists"), list_name)


def _symbols(spark: SparkSession, folder: str) -> DataFrame:
    return clean_symbols(annotation_scan(spark, folder))


def symbol_join(spark: SparkSession, folder: str) -> DataFrame:
    """Count cells with each distinct non-blank symbol of their gene (inner join)."""
    m = count_matrix(spark, folder)
    return m.join(_symbols(spark, folder), "feature_id").select(
        "sample_barcode", "feature_id", "symbol", "read_count")


def symbol_collapse_max(spark: SparkSession, folder: str) -> DataFrame:
    """Per symbol and sample: the maximum over its genes, null if any is null."""
    return collapse_by_max(symbol_join(spark, folder), "symbol", "sample_barcode", "read_count") \
        .select("symbol", "sample_barcode", "read_count")


def protein_coding_filter(spark: SparkSession, folder: str) -> DataFrame:
    m = count_matrix(spark, folder)
    genes = protein_coding_genes(table(spark, folder, "gene_annotation"))
    return m.join(genes, "feature_id", "left_semi").select(*CELL_COLUMNS)


def complete_feature_filter(spark: SparkSession, folder: str) -> DataFrame:
    return complete_features(count_matrix(spark, folder)).select(*CELL_COLUMNS)


def count_gene_filter_stats(spark: SparkSession, folder: str, cap: float = 1e5, k: float = 10,
                            v: float = 5) -> DataFrame:
    """Tumour-project genes passing the cap, total and variance filters, with statistics."""
    m = complete_features(count_matrix(spark, folder, [TUMOUR_PROJECT]))
    return count_gene_filters(m, cap, k, v)


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    return feature_summary_stats(count_matrix(spark, folder))


def metadata_sample_filter(spark: SparkSession, folder: str, projects=(TUMOUR_PROJECT,),
                           sample_types=(PRIMARY_TUMOUR,), exclude=()) -> DataFrame:
    """Cells of samples whose chosen file's manifest row meets the predicate."""
    m = with_sample_type(spark, folder, count_matrix(spark, folder))
    norm = [p.strip().lower() for p in projects]
    types = [t.strip().lower() for t in sample_types]
    keep = (F.lower(F.trim("project_id")).isin(norm) & F.lower(F.trim("sample_type")).isin(types))
    if exclude:
        keep = keep & ~F.col("sample_barcode").isin(list(exclude))
    return m.filter(keep).select(*CELL_COLUMNS)


def seeded_sample_draw(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    m = count_matrix(spark, folder, [TUMOUR_PROJECT])
    return seeded_draw(m.select("sample_barcode"), n, seed)


def wide_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """The count matrix of every project as tab-separated text: one line per gene, one column per sample.

    Each project has its own folder and header. Returns the written lines with their ``project_id``.
    """
    out = f"{shared_dir(spark, 'wide-matrix')}/table"
    write_wide_text(count_matrix(spark, folder), out, "feature_id", "sample_barcode", "read_count", by=["project_id"],
                    columns=matrix_samples(table(spark, folder, "count_files"), table(spark, folder, "count_cells")))
    return spark.read.text(out).select("project_id", F.col("value").alias("line"))


def result_table_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the annotation (TSV) and the tumour manifest (CSV); report rows per file written."""
    out = shared_dir(spark, "exports")
    ann = scan_annotation(table(spark, folder, "gene_annotation"))
    manifest = select_manifest(table(spark, folder, "count_files"))
    ann.write.mode("overwrite").option("sep", "\t").option("header", True).csv(f"{out}/annotation")
    manifest.write.mode("overwrite").option("header", True).csv(f"{out}/samples")
    a = spark.read.option("sep", "\t").option("header", True).csv(f"{out}/annotation")
    s = spark.read.option("header", True).csv(f"{out}/samples")
    return (a.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("annotation").alias("table"), "rows")
            .unionByName(s.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit("samples").alias("table"), "rows")))


def population_levels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "array_samples").select(clean_population(F.col("population")))


# ---------------------------------------------------------------- plain-SQL statements
# Plain SQL statements of what some of the jobs above return, over the landed
# tables registered as views under their names. Tests run them in an embedded
# SQL engine and compare with the Spark results.

MANIFEST_SQL = """
SELECT DISTINCT file_id, file_name, sample_barcode, project_id, trim(data_category) AS data_category,
       workflow_type, access, trim(sample_type) AS sample_type, landed_at
FROM count_files
WHERE lower(trim(project_id)) = 'prj-mamm'
  AND lower(trim(data_category)) = 'transcriptome profiling'
  AND lower(trim(data_type)) = 'gene expression quantification'
  AND lower(trim(experimental_strategy)) = 'rna-seq'
  AND lower(trim(workflow_type)) = 'star - counts'
  AND lower(trim(access)) = 'open'
"""

COUNT_FILE_INGEST_SQL = r"""
SELECT DISTINCT file_id, project_id, feature_id, read_count, landed_at
FROM count_cells
WHERE regexp_matches(feature_id, '^GX[0-9]{11}\.[0-9]+$')
  AND (read_count IS NULL OR read_count >= 0)
"""

COUNT_MATRIX_SQL = r"""
WITH listed AS (
  SELECT DISTINCT file_id, sample_barcode, project_id, landed_at
  FROM count_files
  WHERE lower(trim(data_category)) = 'transcriptome profiling'
    AND lower(trim(data_type)) = 'gene expression quantification'
    AND lower(trim(experimental_strategy)) = 'rna-seq'
    AND lower(trim(workflow_type)) = 'star - counts'
    AND lower(trim(access)) = 'open'
), lines AS (
  SELECT DISTINCT file_id, feature_id, read_count
  FROM count_cells WHERE regexp_matches(feature_id, '^GX[0-9]{11}\.[0-9]+$')
), chosen AS (
  SELECT file_id, sample_barcode, project_id FROM (
    SELECT *, row_number() OVER (PARTITION BY sample_barcode
                                 ORDER BY landed_at DESC, file_id DESC) AS rn
    FROM listed WHERE file_id IN (SELECT file_id FROM count_cells)) WHERE rn = 1
), genes AS (
  SELECT DISTINCT feature_id FROM lines WHERE file_id IN (SELECT file_id FROM chosen)
)
SELECT c.sample_barcode, c.project_id, g.feature_id, c.file_id,
       CASE WHEN l.file_id IS NULL THEN 0 ELSE l.read_count END AS read_count
FROM chosen c CROSS JOIN genes g
LEFT JOIN lines l ON l.file_id = c.file_id AND l.feature_id = g.feature_id
"""

SYMBOL_JOIN_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL}),
s AS (SELECT DISTINCT feature_id, trim(symbol) AS symbol FROM gene_annotation
      WHERE symbol IS NOT NULL AND trim(symbol) <> '')
SELECT m.sample_barcode, m.feature_id, s.symbol, m.read_count FROM m JOIN s USING (feature_id)
"""

SYMBOL_COLLAPSE_MAX_SQL = f"""
WITH j AS ({SYMBOL_JOIN_SQL})
SELECT symbol, sample_barcode,
       CASE WHEN count(*) = count(read_count) THEN max(read_count) END AS read_count
FROM j GROUP BY symbol, sample_barcode
"""

FULL_OUTER_BIND_SQL = f"""
WITH l AS ({COUNT_FILE_INGEST_SQL}),
f AS (SELECT DISTINCT file_id FROM l), g AS (SELECT DISTINCT feature_id FROM l)
SELECT g.feature_id, f.file_id, l.read_count
FROM g CROSS JOIN f LEFT JOIN l ON l.file_id = f.file_id AND l.feature_id = g.feature_id
"""

FEATURE_SUMMARY_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL})
SELECT feature_id, count(read_count) AS n, sum(read_count) AS total, avg(read_count) AS mean,
       max(read_count) AS max_count, var_samp(read_count) AS variance,
       stddev_samp(read_count) AS sd,
       CASE WHEN avg(read_count) <> 0 THEN stddev_samp(read_count) / avg(read_count) END AS cv
FROM m GROUP BY feature_id
"""

PROTEIN_CODING_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL})
SELECT sample_barcode, feature_id, read_count FROM m
WHERE feature_id IN (SELECT feature_id FROM gene_annotation
                     WHERE biotype = 'protein_coding' AND symbol IS NOT NULL AND trim(symbol) <> '')
"""

COMPLETE_FEATURE_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL})
SELECT sample_barcode, feature_id, read_count FROM m
WHERE feature_id NOT IN (SELECT feature_id FROM m WHERE read_count IS NULL)
"""

COUNT_GENE_FILTERS_SQL = f"""
WITH m AS (SELECT * FROM ({COUNT_MATRIX_SQL}) WHERE project_id = 'PRJ-MAMM'),
c AS (SELECT * FROM m WHERE feature_id NOT IN (SELECT feature_id FROM m WHERE read_count IS NULL))
SELECT feature_id, sum(read_count) AS total, max(read_count) AS max_count,
       var_samp(read_count) AS variance
FROM c GROUP BY feature_id
HAVING max(read_count) < 1e5 AND sum(read_count) >= 10 AND var_samp(read_count) > 5
"""

DATASET_SHAPE_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL})
SELECT project_id, count(DISTINCT sample_barcode) AS n_samples,
       count(DISTINCT feature_id) AS n_features, count(*) AS n_cells,
       count(*) FILTER (WHERE read_count IS NULL) AS n_null,
       count(*) FILTER (WHERE read_count = 0) AS n_zero
FROM m GROUP BY project_id
"""

ANNOTATION_SCAN_SQL = """
SELECT DISTINCT feature_id, biotype, hgnc_symbol, symbol FROM gene_annotation
WHERE feature_id IN (SELECT feature_id FROM count_cells WHERE feature_id LIKE 'GX%')
"""

COHORT_LIST_SQL = """
SELECT DISTINCT trim(entry, ' ' || chr(9) || chr(10) || chr(13)) AS patient_id
FROM cohort_lists
WHERE list_name = 'tnbc' AND trim(entry, ' ' || chr(9) || chr(10) || chr(13)) <> ''
"""

COHORT_SPLIT_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL}),
s AS (SELECT DISTINCT m.sample_barcode FROM m
      JOIN count_files f ON f.file_id = m.file_id
      WHERE m.project_id = 'PRJ-MAMM' AND lower(trim(f.sample_type)) = 'primary tumor'),
ids AS ({COHORT_LIST_SQL})
SELECT sample_barcode,
       CASE WHEN EXISTS (SELECT 1 FROM ids WHERE contains(s.sample_barcode, ids.patient_id))
            THEN 'tnbc' ELSE 'other' END AS cohort
FROM s
"""

KEY_ALIGNMENT_SQL = """
WITH sets AS (
  SELECT 'files' AS chk, 'l' AS side, file_id AS k FROM count_cells
  UNION SELECT 'files', 'r', file_id FROM count_files
  UNION SELECT 'genes', 'l', feature_id FROM count_cells WHERE feature_id LIKE 'GX%'
  UNION SELECT 'genes', 'r', feature_id FROM gene_annotation
  UNION SELECT 'gene_ids', 'l', regexp_replace(feature_id, '\\.[^.]*$', '')
        FROM count_cells WHERE feature_id LIKE 'GX%'
  UNION SELECT 'gene_ids', 'r', regexp_replace(feature_id, '\\.[^.]*$', '') FROM gene_annotation
), per AS (
  SELECT chk, k, CASE WHEN count(DISTINCT side) = 2 THEN 'both'
                      WHEN min(side) = 'l' THEN 'left_only' ELSE 'right_only' END AS status
  FROM sets GROUP BY chk, k
), grid AS (
  SELECT * FROM (VALUES ('files'), ('genes'), ('gene_ids')) c(chk),
                (VALUES ('both'), ('left_only'), ('right_only')) s(status)
)
SELECT grid.chk AS "check", grid.status, count(per.k) AS n
FROM grid LEFT JOIN per ON per.chk = grid.chk AND per.status = grid.status
GROUP BY grid.chk, grid.status
"""

FREQUENCY_TABLE_SQL = f"""
SELECT 'sample_type' AS what, lower(trim(sample_type)) AS level, count(DISTINCT file_id) AS n
FROM ({MANIFEST_SQL}) GROUP BY 2
UNION ALL
SELECT 'population', trim(population), count(*) FROM array_samples GROUP BY 2
"""

COHORT_UNION_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL}), c AS ({COHORT_SPLIT_SQL})
SELECT m.sample_barcode, m.feature_id, c.cohort AS "group", m.read_count
FROM m JOIN c ON c.sample_barcode = m.sample_barcode
"""

METADATA_SAMPLE_FILTER_SQL = f"""
WITH m AS ({COUNT_MATRIX_SQL}),
f AS (SELECT DISTINCT file_id, project_id, sample_type FROM count_files)
SELECT m.sample_barcode, m.feature_id, m.read_count
FROM m JOIN f ON f.file_id = m.file_id
WHERE lower(trim(f.project_id)) = 'prj-mamm' AND lower(trim(f.sample_type)) = 'primary tumor'
"""
