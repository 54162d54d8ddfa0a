"""Shared inputs of the jobs: matrices and cohorts built from the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.operators.cohorts import split_cohort
from exprflow.sources.annotation import cohort_list_scan
from exprflow.sources.arrays import array_metadata, series_matrix_ingest
from exprflow.sources.counts import assemble_count_matrix, manifest_query
from exprflow.tables import read_table

TUMOUR_PROJECT = "PRJ-MAMM"
PRIMARY_TUMOUR = "Primary Tumor"
COHORT_LIST = "tnbc"
COHORT_IN, COHORT_OUT = "tnbc", "other"
REFERENCE_POPULATION = "Naive T cell"
TIME_COURSE_STUDY = "TC000"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def count_matrix(spark: SparkSession, folder: str, projects=None) -> DataFrame:
    """The assembled long count matrix (any project), optionally restricted to projects."""
    return assemble_count_matrix(table(spark, folder, "count_files"),
                                 table(spark, folder, "count_cells"), projects=projects)


def with_sample_type(spark: SparkSession, folder: str, matrix: DataFrame) -> DataFrame:
    """Attach the chosen file's trimmed sample type to each cell."""
    manifest = manifest_query(table(spark, folder, "count_files"), project_id=None)
    return matrix.join(manifest.select("file_id", "sample_type"), "file_id")


def tumour_matrix(spark: SparkSession, folder: str, sample_type: str = PRIMARY_TUMOUR) -> DataFrame:
    """Cells of the tumour project's samples of one sample type."""
    m = with_sample_type(spark, folder, count_matrix(spark, folder, [TUMOUR_PROJECT]))
    return (m.filter(F.lower(F.col("sample_type")) == sample_type.lower())
            .select("sample_barcode", "project_id", "feature_id", "file_id", "read_count"))


def tumour_cohorts(spark: SparkSession, folder: str, matrix: DataFrame | None = None) -> DataFrame:
    """``(sample_barcode, cohort)`` for primary tumour samples of the tumour project."""
    m = matrix if matrix is not None else tumour_matrix(spark, folder)
    ids = cohort_list_scan(table(spark, folder, "cohort_lists"), COHORT_LIST)
    return split_cohort(m.select("sample_barcode").distinct(), ids, COHORT_IN, COHORT_OUT)


def series(spark: SparkSession, folder: str) -> DataFrame:
    return series_matrix_ingest(table(spark, folder, "series_values"),
                                table(spark, folder, "array_samples"))


def array_groups(spark: SparkSession, folder: str) -> DataFrame:
    """``(sample_id, population)`` of the default platform's arrays with a population."""
    meta = array_metadata(table(spark, folder, "array_samples"))
    return (meta.filter((F.col("platform_id") == "PL-HX133") & F.col("population").isNotNull())
            .select("sample_id", "population"))


def populations(groups: DataFrame) -> tuple[str, list[str]]:
    """Reference level first, then the other levels in name order (a handful of values)."""
    levels = sorted(r[0] for r in groups.select("population").distinct().collect())
    others = [lv for lv in levels if lv != REFERENCE_POPULATION]
    return REFERENCE_POPULATION, others
