"""The cohort comparison where one tumour sample has no reads: all counts of its file are missing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from exprflow.plans import cohort
from tests.frames import assert_same, sql_frame


@pytest.fixture(scope="module")
def unread(spark, small, tmp_path_factory) -> tuple[str, str]:
    """A folder of tables, and the sample in it whose counts were blanked for this test."""
    folder = str(tmp_path_factory.mktemp("unread"))
    for name in ("count_files", "cohort_lists", "gene_annotation"):
        os.symlink(f"{small}/{name}.parquet", f"{folder}/{name}.parquet")
    sample = cohort.cohort_split(spark, small).where("cohort = 'other'").agg(F.min("sample_barcode")).first()[0]
    files = [r[0] for r in spark.read.parquet(f"{small}/count_files.parquet").where(F.col("sample_barcode") == sample).select("file_id").collect()]
    cells = spark.read.parquet(f"{small}/count_cells.parquet")
    blanked = cells.withColumn("read_count", F.when(~F.col("file_id").isin(files), F.col("read_count")))
    pq.write_table(blanked.toArrow(), f"{folder}/count_cells.parquet")
    return folder, sample


def test_factors(spark, unread):
    folder, sample = unread
    found = cohort.tmm_factors(spark, folder).toPandas()
    assert sample in set(found.sample_barcode) and found.norm_factor.notna().all()
    assert_same(found, sql_frame(folder, cohort.TMM_FACTORS_SQL), key=["sample_barcode"])


def test_counts_per_million(spark, unread):
    folder, sample = unread
    found = cohort.cpm(spark, folder).toPandas()
    assert found[found.sample_barcode == sample].cpm.isna().all() and found[found.sample_barcode != sample].cpm.notna().all()
    assert_same(found, sql_frame(folder, cohort.CPM_SQL), key=["sample_barcode", "feature_id"])


def test_fold_changes(spark, unread):
    folder, _ = unread
    assert_same(cohort.log2_ratio_of_means(spark, folder).toPandas(), sql_frame(folder, cohort.LOG2_RATIO_OF_MEANS_SQL), key=["feature_id"])


@pytest.fixture(scope="module")
def ranked(spark, unread):
    return cohort.rank_sum_tests(spark, unread[0]).toPandas().set_index("feature_id").sort_index()


def test_rank_sums(spark, unread, ranked):
    folder, _ = unread
    values = sql_frame(folder, cohort.CPM_SQL).merge(cohort.cohort_split(spark, folder).toPandas(), on="sample_barcode").dropna()
    values["rank"] = values.cpm.round(9).groupby(values.feature_id).rank()
    ours = values[values.cohort == "tnbc"].groupby("feature_id")["rank"].agg(["sum", "size"])
    w = ours["sum"] - ours["size"] * (ours["size"] + 1) / 2
    assert (ranked.w.dropna() - w.reindex(ranked.w.dropna().index)).abs().max() < 1e-6 and ranked.p_value.notna().any()


def test_dispersions(spark, unread, ranked):
    found = cohort.cohort_nb_dispersions(spark, unread[0]).toPandas()
    assert set(found.feature_id) == set(ranked.index) and (found.tagwise > 0).all() and found.ave_log_cpm.notna().all()


@pytest.fixture(scope="module")
def modelled(spark, unread):
    return cohort.ql_f_test(spark, unread[0]).toPandas().set_index("feature_id")


def test_quasi_likelihood(modelled, ranked):
    assert set(modelled.index) == set(ranked.index) and modelled.p_value.between(0, 1).all() and modelled.log2_fc.notna().all()
