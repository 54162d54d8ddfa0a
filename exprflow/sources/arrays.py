"""Microarray inputs: series values, per-array probe intensity files and chip layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PLATFORM = "PL-HX133"


def file_name_of(url: Column) -> Column:
    """Last '/'-separated segment of a URL."""
    return F.substring_index(url, "/", -1)


def clean_population(col: Column) -> Column:
    """Trimmed population; blank becomes null."""
    t = F.trim(col)
    return F.when(t == "", F.lit(None)).otherwise(t)


def array_metadata(arrays: DataFrame) -> DataFrame:
    """``(sample_id, file_name, population, platform_id)`` per array."""
    return arrays.select("sample_id", file_name_of(F.col("file_url")).alias("file_name"),
                         clean_population(F.col("population")).alias("population"),
                         "platform_id", "title", "file_url")


def series_matrix_ingest(values: DataFrame, arrays: DataFrame,
                         platform: str | None = DEFAULT_PLATFORM) -> DataFrame:
    """Series values of one platform with population and file name attached."""
    meta = array_metadata(arrays)
    if platform is not None:
        meta = meta.filter(F.col("platform_id") == platform)
    return values.join(meta.select("sample_id", "population", "file_name"), "sample_id").select(
        "sample_id", "probeset_id", "value", "population", "file_name")


def array_relabel(intensities: DataFrame, arrays: DataFrame) -> DataFrame:
    """Per intensity file: its accession and metadata, or nulls when unmatched.

    The metadata side has one row per array, so it is the small build side.
    """
    files = intensities.select("file_name").distinct()
    meta = array_metadata(arrays).select("file_name", "sample_id", "population", "platform_id",
                                         F.lit(True).alias("matched"))
    return (files.join(meta, "file_name", "left")
            .select("file_name", "sample_id", "population", "platform_id",
                    F.coalesce(F.col("matched"), F.lit(False)).alias("matched")))


def probe_intensity_ingest(intensities: DataFrame, probe_map: DataFrame,
                           arrays: DataFrame) -> DataFrame:
    """Intensity cells named by accession, with probe and probe-set ids from the layout.

    A file landed twice counts once; files with no metadata row are left out
    (see :func:`unmatched_intensity_files`).
    """
    meta = array_metadata(arrays).select("file_name", "sample_id")
    cells = (intensities.dropDuplicates(["file_name", "x", "y"])
             .join(meta, "file_name"))
    layout = probe_map.select("x", "y", "probe_id", "probeset_id").dropDuplicates(["x", "y"])
    return (cells.join(layout, ["x", "y"], "left")
            .select("sample_id", "x", "y", "probe_id", "probeset_id", "intensity"))


def unmatched_intensity_files(intensities: DataFrame, arrays: DataFrame) -> DataFrame:
    """Report: intensity files with no array metadata row, with their cell counts."""
    meta = array_metadata(arrays).select("file_name")
    return (intensities.join(meta, "file_name", "left_anti")
            .groupBy("file_name").agg(F.count(F.lit(1)).alias("n_cells")))
