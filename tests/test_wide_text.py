"""Wide text matrices, written and read; the odd lines are made up for these tests."""

from __future__ import annotations

import pytest

from exprflow.plans.common import count_matrix
from exprflow.plans.counts import wide_matrix_export


def write_lines(folder, name, lines):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text("\n".join(lines) + "\n")


def test_exported_matrix_has_the_samples_of_every_project(spark, small):
    samples: dict[str, set[str]] = {}
    for project, sample in count_matrix(spark, small).select("project_id", "sample_barcode").distinct().collect():
        samples.setdefault(project, set()).add(sample)
    lines = wide_matrix_export(spark, small).collect()
    headers = {r["project_id"]: set(r["line"].split("\t")) for r in lines if not r["line"].startswith("GX")}
    assert len(samples) > 1 and headers == samples
