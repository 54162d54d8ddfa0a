"""Gene annotation exports and patient-id lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ANNOTATION_ATTRIBUTES = ("feature_id", "biotype", "hgnc_symbol", "symbol")


def annotation_scan(annotation: DataFrame, attributes: Sequence[str] = ANNOTATION_ATTRIBUTES,
                    ids: DataFrame | None = None, id_col: str = "feature_id") -> DataFrame:
    """Chosen attributes of the export as unique rows, optionally only for ``ids``.

    Values are kept as given: blank and null differ and white space is not trimmed.
    """
    rows = annotation.select(*attributes)
    if ids is not None:
        rows = rows.join(ids.select(id_col).distinct(), id_col, "left_semi")
    return rows.distinct()


def clean_symbols(annotation: DataFrame) -> DataFrame:
    """``(feature_id, symbol)`` with symbols trimmed; blank and null symbols dropped."""
    sym = F.trim(F.col("symbol"))
    return (annotation.select("feature_id", sym.alias("symbol"))
            .filter(F.col("symbol").isNotNull() & (F.col("symbol") != ""))
            .distinct())


def cohort_list_scan(lists: DataFrame, list_name: str = "tnbc") -> DataFrame:
    """Distinct patient ids of one list, trimmed of spaces, tabs and carriage returns."""
    entry = F.regexp_replace(F.col("entry"), r"^[\s]+|[\s]+$", "")
    return (lists.filter(F.col("list_name") == list_name)
            .select(entry.alias("patient_id"))
            .filter(F.col("patient_id") != "")
            .distinct())


def first_match_lookup(keys: DataFrame, lookup: DataFrame, key: str, order_col: str,
                       value_cols: Sequence[str]) -> DataFrame:
    """Left lookup taking the first matching lookup row by ``order_col``.

    The lookup is reduced to one row per key with ``min_by`` (a partial
    aggregate, so repeated keys are combined before the shuffle), then joined.
    """
    first = (lookup.groupBy(key)
             .agg(F.min_by(F.struct(*value_cols), F.col(order_col)).alias("_first"))
             .select(key, *[F.col(f"_first.{c}").alias(c) for c in value_cols]))
    return keys.select(key).distinct().join(first, key, "left")


def first_by_window(df: DataFrame, key: str, order_cols) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order_cols)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
