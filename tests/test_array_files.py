"""Raw array text files against plain Python, on landed tables and made-up broken files."""

from __future__ import annotations

import math
import re

import pytest

from exprflow.plans import array_files
from exprflow.sources.array_text import read_intensity_text, read_series_text
from exprflow.tables import read_table

NUMBER = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def files(spark, folder, ending):
    lines = sorted((r["file_name"], r["line_no"], r["line"]) for r in read_table(spark, folder, "array_text").collect() if r["file_name"].endswith(ending))
    return {name: [(n, line) for f, n, line in lines if f == name] for name in {f for f, _, _ in lines}}


def bare(text):
    text = text.strip()
    return text[1:-1].strip() if len(text) > 1 and text[0] == text[-1] == '"' else text


def plain_series(lines):
    rows, broken, facts, names, seen, inside = [], [], [], None, set(), False
    for number, line in lines:
        if line.strip() in ("!series_matrix_table_begin", "!series_matrix_table_end"):
            inside = line.strip().endswith("begin")
        elif line.strip() and not inside:
            facts.append([bare(f) for f in line.split("\t")])
        elif line.strip():
            fields = [bare(f) for f in line.split("\t")]
            missing = lambda f: f.upper() in ("", "NA", "NULL")
            if names is None:
                names = fields
            elif len(fields) != len(names) or not fields[0] or fields[0] in seen or not all(missing(f) or NUMBER.fullmatch(f) for f in fields[1:]):
                broken.append(number)
            else:
                seen.add(fields[0])
                rows += [(k, name, fields[0], None if missing(f) else float(f)) for k, (name, f) in enumerate(zip(names[1:], fields[1:]), 1)]
    platform = next(f for f in facts if f[0] == "!Sample_platform_id")
    kinds = [f for f in facts if f[0].startswith("!Sample_characteristics")]
    population = lambda k: next((f[k][16:].strip() or None for f in kinds if f[k].startswith("cell population:")), None)
    return {(name, probe, value, platform[k], population(k)) for k, name, probe, value in rows}, broken


def plain_cells(lines):
    section, size, masks, cells, broken, table = "", {}, set(), {}, [], False
    for number, line in ((n, text.strip()) for n, text in lines if text.strip()):
        fields = [f.strip() for f in line.split("\t")]
        if line.startswith("["):
            section, table = line, False
        elif line.startswith("CellHeader="):
            table = True
        elif section == "[HEADER]":
            size[line.split("=")[0]] = line.split("=")[1]
        elif table and section == "[MASKS]":
            masks.add((int(fields[0]), int(fields[1])))
        elif table and section == "[INTENSITY]":
            numbers = [float(f) for f in fields if NUMBER.fullmatch(f)]
            good = len(numbers) == len(fields) == 5 and 0 <= numbers[0] < int(size["Cols"]) and 0 <= numbers[1] < int(size["Rows"]) and numbers[2] >= 0
            if good and tuple(numbers[:2]) not in cells:
                cells[tuple(numbers[:2])] = numbers[2]
            else:
                broken.append(number)
    return {(*place, value, place in masks) for place, value in cells.items()}, broken


@pytest.mark.parametrize("where", ["small", "odd"])
def test_series_files_equal_plain_reading(spark, request, tmp_path, where):
    folder = request.getfixturevalue(where)
    got = array_files.series_text_job(spark, folder, str(tmp_path)).collect()
    report = {(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{tmp_path}/broken_lines").collect()}
    facts = spark.read.parquet(f"{tmp_path}/sample_facts").collect()
    want, lost = set(), set()
    for name, lines in files(spark, folder, "_series_matrix.txt").items():
        rows, broken = plain_series(lines)
        want |= {(name, *row) for row in rows}
        lost |= {(name, number) for number in broken}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert report == lost and lost
    assert {(r["file_name"], r["sample_id"]) for r in facts} == {row[:2] for row in want} and len(facts) == len({row[:2] for row in want})


@pytest.mark.parametrize("where", ["small", "odd"])
def test_intensity_files_equal_plain_reading(spark, request, tmp_path, where):
    folder = request.getfixturevalue(where)
    got = array_files.intensity_text_ingest(spark, folder, str(tmp_path)).collect()
    layout = {(r["x"], r["y"]): (r["probe_id"], r["probeset_id"]) for r in read_table(spark, folder, "probe_map").collect()}
    want, lost, short = set(), set(), set()
    for name, lines in files(spark, folder, ".CEL.txt").items():
        cells, broken = plain_cells(lines)
        want |= {(name.split(".")[0], *cell, *layout.get(cell[:2], (None, None))) for cell in cells}
        lost |= {(name, number) for number in broken}
        if len(cells) < next(int(line.split("=")[1]) for _, line in lines if line.strip().startswith("NumberCells=")):
            short.add(name)
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert {(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{tmp_path}/broken_lines").collect()} == lost and lost
    assert {r["file_name"] for r in spark.read.parquet(f"{tmp_path}/incomplete_files").collect()} == short and short


def test_broken_lines_tell_why(spark):
    made_up = ["!Sample_platform_id\tP1\tP1", "!series_matrix_table_begin", "ID_REF\tS1\tS2", "a\t1\t2", "a\t3\t4", "b\t1", "\t1\t2", "c\tx\t2", " ", 'd\t "5" \tnull\r']
    lines = spark.createDataFrame([("m_series_matrix.txt", n, line) for n, line in enumerate(made_up, 1)], "file_name string, line_no long, line string")
    values, _, broken = read_series_text(lines)
    assert {(r["line_no"], r["reason"]) for r in broken.collect()} == {(5, "repeated id"), (6, "wrong number of fields"), (7, "no id"), (8, "text in place of a number")}
    assert sorted((r["probeset_id"], r["sample_id"], r["value"], r["platform_id"], r["population"]) for r in values.collect()) == [
        ("a", "S1", 1.0, "P1", None), ("a", "S2", 2.0, "P1", None), ("d", "S1", 5.0, "P1", None), ("d", "S2", None, "P1", None)]
    made_up = ["[HEADER]", "Cols=2", "Rows=2", "[INTENSITY]", "NumberCells=4", "CellHeader=X\tY\tMEAN\tSTDV\tNPIXELS",
               "0\t0\t5\t1\t9", "0\t0\t6\t1\t9", "2\t0\t5\t1\t9", "0\t1\t-5\t1\t9", "0\t1\t5", "1.5\t1\t5\t1\t9"]
    cells, broken, incomplete = read_intensity_text(spark.createDataFrame([("m.CEL.txt", n, line) for n, line in enumerate(made_up, 1)], lines.schema))
    assert [tuple(r) for r in cells.collect()] == [("m.CEL.txt", 0, 0, 5.0, False)]
    assert {(r["line_no"], r["reason"]) for r in broken.collect()} == {
        (8, "repeated place"), (9, "outside the chip"), (10, "negative intensity"), (11, "not five numbers"), (12, "outside the chip")}
    assert [tuple(r) for r in incomplete.collect()] == [("m.CEL.txt", 4, 1)] and math.isfinite(cells.first()["intensity"])
