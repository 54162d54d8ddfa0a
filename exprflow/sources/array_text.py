"""Raw text files of arrays, where facts and a table share one file: series matrices and sectioned intensity files.

Both readers take landed lines, ``(file_name, line_no, line)``, and never need a whole
file in one task: the few lines that tell where a table begins and ends are
gathered per file and sent to all other lines.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from exprflow.sources.wide_text import NUMBER
from exprflow.tables import sent_if_small

SERIES_FILES, INTENSITY_FILES = "_series_matrix.txt", ".CEL.txt"
TABLE_BEGIN, TABLE_END = "!series_matrix_table_begin", "!series_matrix_table_end"
POPULATION = "cell population:"
WHITE_SPACE = " \t\r\n\x0b\x0c"
MISSING = ("", "NA", "NULL")


class SeriesText(NamedTuple):
    """``values(file_name, sample_id, probeset_id, value, platform_id, population)``, one row of facts per sample, and broken lines."""

    values: DataFrame
    facts: DataFrame
    broken: DataFrame


class IntensityText(NamedTuple):
    """``cells(file_name, x, y, intensity, masked)``, broken lines, and files with fewer good cells than they announce."""

    cells: DataFrame
    broken: DataFrame
    incomplete: DataFrame


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def _unquoted(text: Column) -> Column:
    """Text without white space, then enclosing double quotes, then white space again."""
    bare = stripped(text)
    return F.when((F.length(bare) > 1) & bare.startswith('"') & bare.endswith('"'), stripped(bare.substr(F.lit(2), F.length(bare) - 2))).otherwise(bare)


def _fields(line: Column) -> Column:
    return F.transform(F.split(line, "\t", -1), _unquoted)


def _without(lines: DataFrame, kept: DataFrame, reason: str) -> DataFrame:
    """Report the lines that are not among the kept ones."""
    return lines.join(kept.select("file_name", "line_no"), ["file_name", "line_no"], "left_anti").select("file_name", "line_no", "line", F.lit(reason).alias("reason"))


def _sample_facts(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per file and sample, in the header's order: ``at``, ``sample_id``, and ``facts`` as names and values."""
    given = (lines.where(stripped("line").startswith("!Sample_")).withColumn("fields", _fields(F.col("line")))
             .select("file_name", "line_no", F.col("fields")[0].alias("name"), F.posexplode(F.slice("fields", F.lit(2), F.size("fields"))).alias("at", "value")))
    facts = given.groupBy("file_name", "at").agg(F.sort_array(F.collect_list(F.struct("line_no", "name", "value"))).alias("facts"))
    samples = headers.select("file_name", F.posexplode(F.slice("names", F.lit(2), F.size("names"))).alias("at", "sample_id"))
    return (samples.join(facts, ["file_name", "at"], "left")
            .withColumn("facts", F.transform(F.coalesce("facts", F.array()), lambda f: F.struct(f["name"].alias("name"), f["value"].alias("value")))))


def read_series_text(lines: DataFrame) -> SeriesText:
    """Read series-matrix files: facts of the samples, then a table with a header and a line per probe set.

    A line of the table is broken if its number of fields isn't the header's, its id is
    empty, a field is neither a number nor missing (empty, NA, null), or an earlier
    good line has its id. A table without an end goes on to the end of its file.
    """
    lines = lines.where(F.col("file_name").endswith(SERIES_FILES)).select("file_name", "line_no", "line")
    place = lambda mark: F.min(F.when(stripped(F.col("line")) == mark, F.col("line_no")))
    bounds = lines.where(F.col("line").contains("!series_matrix_table")).groupBy("file_name").agg(place(TABLE_BEGIN).alias("begin"), place(TABLE_END).alias("end"))
    inside = (F.col("line_no") > F.col("begin")) & F.coalesce(F.col("line_no") < F.col("end"), F.lit(True))
    placed = lines.join(sent_if_small(bounds), "file_name", "left")
    table = placed.where(inside & (stripped(F.col("line")) != ""))
    headers = (table.groupBy("file_name").agg(F.min(F.struct("line_no", "line")).alias("first"))
               .select("file_name", F.col("first.line_no").alias("header_no"), _fields(F.col("first.line")).alias("names"))).checkpoint()
    facts = _sample_facts(placed.where(~F.coalesce(inside, F.lit(False))), headers).checkpoint()

    named = lambda name: F.filter("facts", lambda f: f["name"].startswith(name))
    population = F.filter(named("!Sample_characteristics"), lambda f: f["value"].startswith(POPULATION))
    text_or_null = lambda text: F.when(stripped(text) != "", stripped(text))
    samples = facts.select("file_name", F.struct(
        "at", "sample_id", text_or_null(F.get(named("!Sample_platform_id"), F.lit(0))["value"]).alias("platform_id"),
        text_or_null(F.substring(F.get(population, F.lit(0))["value"], len(POPULATION) + 1, 1 << 30)).alias("population")).alias("sample"))
    files = headers.join(samples.groupBy("file_name").agg(F.sort_array(F.collect_list("sample")).alias("samples")), "file_name", "left")

    body = table.drop("begin", "end").join(sent_if_small(files), "file_name").where("line_no > header_no").withColumn("fields", _fields(F.col("line")))
    values = F.slice("fields", F.lit(2), F.size("fields"))
    reason = (F.when(F.size("fields") != F.size("names"), "wrong number of fields").when(F.col("fields")[0] == "", "no id")
              .when(F.exists(values, lambda v: ~F.upper(v).isin(*MISSING) & ~v.rlike(NUMBER)), "text in place of a number"))
    judged = body.withColumn("reason", reason)
    whole = judged.where("reason is null").withColumn("probeset_id", F.col("fields")[0])
    good = (whole.groupBy("file_name", "probeset_id").agg(F.min(F.struct("line_no", values.alias("values"), "samples")).alias("first"))
            .select("file_name", "probeset_id", "first.*"))
    cells = good.select("file_name", "probeset_id", F.explode(F.arrays_zip("samples", "values")).alias("cell")).select(
        "file_name", "cell.samples.sample_id", "probeset_id", F.expr("try_cast(cell.values as double)").alias("value"), "cell.samples.platform_id", "cell.samples.population")
    broken = judged.where("reason is not null").select("file_name", "line_no", "line", "reason")
    return SeriesText(cells, facts.drop("at"), broken.unionByName(_without(whole, good, "repeated id")))


def read_intensity_text(lines: DataFrame) -> IntensityText:
    """Read intensity files: sections in brackets, with the chip's size, the cells and the masked cells.

    A cell line is broken if it hasn't five numbers, lies outside the chip, has a
    negative mean, or an earlier good line has its place. Cells of a file that
    breaks off are kept.
    """
    lines = lines.where(F.col("file_name").endswith(INTENSITY_FILES)).select("file_name", "line_no", "line", stripped(F.col("line")).alias("text")).where("text != ''")
    in_order = Window.partitionBy("file_name").orderBy("line_no")
    sections = (lines.where(F.col("text").rlike(r"^\[[^\t]*\]$"))
                .select("file_name", F.col("text").alias("section"), F.col("line_no").alias("begin"), F.lead("line_no").over(in_order).alias("end")))
    inside = (F.col("of") == F.col("file_name")) & (F.col("line_no") > F.col("begin")) & F.coalesce(F.col("line_no") < F.col("end"), F.lit(True))
    placed = lines.join(sent_if_small(sections.where(F.col("section").isin("[HEADER]", "[INTENSITY]", "[MASKS]")).withColumnRenamed("file_name", "of")), inside).drop("of", "begin", "end")

    said = lambda section, name: F.min(F.when((F.col("section") == section) & F.col("text").startswith(f"{name}="), F.expr("try_cast(substring_index(text, '=', -1) as long)")))
    after = lambda section: F.min(F.when((F.col("section") == section) & F.col("text").startswith("CellHeader="), F.col("line_no")))
    files = (placed.where(F.col("text").contains("=")).groupBy("file_name")
             .agg(said("[HEADER]", "Cols").alias("cols"), said("[HEADER]", "Rows").alias("rows"), said("[INTENSITY]", "NumberCells").alias("n_announced"),
                  after("[INTENSITY]").alias("cells_after"), after("[MASKS]").alias("masks_after"))).checkpoint()

    numbers = F.transform(F.split("text", "\t", -1), lambda f: F.when(stripped(f).rlike(NUMBER), stripped(f).cast("double")))
    tabled = placed.join(sent_if_small(files), "file_name").withColumn("numbers", numbers)
    at = lambda k: F.get("numbers", F.lit(k))
    whole_number = lambda value, size: F.coalesce((value == F.floor(value)) & value.between(0, F.col(size) - 1), F.lit(False))
    reason = (F.when((F.size("numbers") != 5) | F.exists("numbers", F.isnull), "not five numbers")
              .when(~whole_number(at(0), "cols") | ~whole_number(at(1), "rows"), "outside the chip").when(at(2) < 0, "negative intensity"))
    judged = tabled.where("section = '[INTENSITY]' and line_no > cells_after").withColumn("reason", reason)
    place = [at(0).cast("int").alias("x"), at(1).cast("int").alias("y")]
    whole = judged.where("reason is null").select("file_name", "line_no", "line", *place, at(2).alias("intensity"))
    good = whole.groupBy("file_name", "x", "y").agg(F.min(F.struct("line_no", "intensity")).alias("first")).select("file_name", "x", "y", "first.*")
    masks = (tabled.where("section = '[MASKS]' and line_no > masks_after").where(at(0).isNotNull() & at(1).isNotNull())
             .select("file_name", *place, F.lit(True).alias("masked")).distinct())
    cells = (good.join(sent_if_small(masks), ["file_name", "x", "y"], "left")
             .select("file_name", "x", "y", "intensity", F.coalesce("masked", F.lit(False)).alias("masked")))
    broken = judged.where("reason is not null").select("file_name", "line_no", "line", "reason").unionByName(_without(whole, good, "repeated place"))
    counted = files.select("file_name", "n_announced").join(good.groupBy("file_name").agg(F.count("*").alias("n_cells")), "file_name", "left")
    incomplete = counted.withColumn("n_cells", F.coalesce("n_cells", F.lit(0))).where("n_cells < n_announced")
    return IntensityText(cells, broken, incomplete)
