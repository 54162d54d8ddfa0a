"""Raw array files: values, cells and sample facts from their text, with reports of what doesn't fit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from exprflow.session import ensure_checkpoint_dir, shared_dir
from exprflow.sources.array_text import read_intensity_text, read_series_text
from exprflow.tables import read_table


def series_text_job(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Values of all series-matrix text files with platform and population.

    Writes the tables ``sample_facts`` and ``broken_lines`` under ``path``, by default a new shared folder.
    """
    ensure_checkpoint_dir(spark)
    values, facts, broken = read_series_text(read_table(spark, folder, "array_text"))
    out = path or shared_dir(spark, "series-text")
    facts.write.parquet(f"{out}/sample_facts")
    broken.write.parquet(f"{out}/broken_lines")
    return values


def intensity_text_ingest(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Cells of all intensity text files with probe and probe-set ids from the chip layout.

    Writes the tables ``broken_lines`` and ``incomplete_files`` under ``path``, by default a new shared folder.
    """
    ensure_checkpoint_dir(spark)
    cells, broken, incomplete = read_intensity_text(read_table(spark, folder, "array_text"))
    out = path or shared_dir(spark, "intensity-text")
    broken.write.parquet(f"{out}/broken_lines")
    incomplete.write.parquet(f"{out}/incomplete_files")
    layout = read_table(spark, folder, "probe_map").select("x", "y", "probe_id", "probeset_id").dropDuplicates(["x", "y"])
    return (cells.join(layout, ["x", "y"], "left")
            .select(F.substring_index("file_name", ".", 1).alias("sample_id"), "x", "y", "intensity", "masked", "probe_id", "probeset_id"))
