"""Raw feed readers and parsers.

A feed table holds one row per landed CSV line: ``file_name``, ``line_no``
(1-based), ``line`` and ``received_at``.  Lines that landed twice are
identical copies and count once.  Within each file, empty lines are skipped
and the first non-empty line with fewer than four fields ends the file: it
and every later line of the file are not read.  Requests and grades take
effect in ``seq`` order: rank by ``received_at``, then ``file_name``, then
``line_no``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.functions.fields import (
    csv_fields,
    field,
    field_count,
    is_decimal_text,
    is_null_word,
    parse_int_text,
    round_decimal_text,
)
from seatwise.session import materialize
from seatwise.sources.tables import table_path

FEED_LABELS = {"course_feed": "course", "add_drop_feed": "add_drop", "grade_feed": "grade"}
MIN_FIELDS = 4
#: Lines of a file that stay together when lines are spread, so that a huge file is shared among tasks.
BLOCK = 1 << 16
#: Fields with a column of their own in stored lines; the others stay in an array.
OWN_COLUMNS = 5


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed feed read as a stream of new files (explicit schema).

    ``path`` is the feed's folder of landed Parquet files; a single file
    ``<folder>/<feed>.parquet`` is read through its folder with a file filter.
    """
    from seatwise.sources.fs import is_dir

    reader = spark.readStream.schema(schemas.FEED_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _in_blocks(lines: DataFrame) -> DataFrame:
    """Spread lines by file and ``block``, a run of its lines."""
    return lines.withColumn("block", F.floor(F.col("line_no") / BLOCK)).repartition("file_name", "block")


def read_feed(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """Read a landed feed with its explicit schema; repeated copies count once.

    Lines come spread by ``block``, which numbering them needs as well.
    """
    raw = spark.read.schema(schemas.FEED_LINES).parquet(table_path(root, feed))
    return _in_blocks(raw).dropDuplicates(["file_name", "block", "line_no"])


def _with_fields(lines: DataFrame) -> DataFrame:
    return (lines
            .withColumn("fields", csv_fields(F.col("line")))
            .withColumn("n_fields", field_count(F.col("line"), F.col("fields")))
            .withColumn("is_empty", F.col("line") == ""))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields``, ``n_fields``, ``is_empty``, ``short_line_no`` and ``cut_off``.

    ``short_line_no`` is the file's first non-empty line with fewer than four
    fields.  It is found with an aggregate per file (partial aggregation
    before the shuffle, so one huge file costs no more than many small ones)
    and joined back; Spark's adaptive execution broadcasts the per-file
    table when it is small and splits skewed files otherwise.

    Lines with a column ``ended_at`` belong to files of which an earlier part
    was read before; it holds the short line found there, if any.
    """
    with_fields = _with_fields(lines)
    return _with_cut_off(with_fields, _short_lines(with_fields))


def _short_lines(with_fields: DataFrame) -> DataFrame:
    return (with_fields
            .filter(F.col("n_fields").between(1, MIN_FIELDS - 1))
            .groupBy("file_name")
            .agg(F.min("line_no").alias("short_line_no")))


def _with_cut_off(with_fields: DataFrame, short: DataFrame) -> DataFrame:
    joined = with_fields.join(short, "file_name", "left")
    if "ended_at" in with_fields.columns:
        joined = joined.withColumn("short_line_no", F.least("short_line_no", "ended_at"))
    return (joined
            .withColumn("cut_off", F.coalesce(F.col("line_no") >= F.col("short_line_no"), F.lit(False))))


def _same(left: str, right: str, columns: list[str]) -> Column:
    """Rows of two aliased tables agree in ``columns``, nulls included."""
    return reduce(and_, (F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns))


def _own_columns(split: DataFrame) -> DataFrame:
    """Split lines with a column for each of the first fields and an array of the others."""
    fields = F.col("fields")
    more = F.when(F.col("n_fields") > OWN_COLUMNS, F.slice(fields, OWN_COLUMNS + 1, F.size(fields)))
    return split.withColumns({**{f"field_{i}": field(fields, i) for i in range(1, OWN_COLUMNS + 1)}, "more_fields": more}).drop("fields")


def stored_split(lines: DataFrame, typed: Callable[[DataFrame], DataFrame] = _own_columns) -> DataFrame:
    """Non-empty lines as ``split_lines`` gives them, stored and with ``seq``, for loads that go through a feed several times.

    Copies are removed, lines split and put in order once.  Lines are sorted
    within blocks of a file only: what stands before a block comes from a
    table with one row per block.  The parsers take the result in place of
    raw lines, unless ``typed`` puts other columns in place of the fields.
    """
    if "block" not in lines.columns:
        lines = _in_blocks(lines)
    group = ["received_at", "file_name", "block"]
    stored = materialize(typed(_with_fields(lines).where(~F.col("is_empty")).drop("line", "is_empty"))
                         .sortWithinPartitions("file_name", "block", "received_at", "line_no")
                         .withColumn("place", F.monotonically_increasing_id()))
    cut = _with_cut_off(stored, materialize(_short_lines(stored)))
    # The lines of a block that are read stand before those that are cut off.
    blocks = cut.groupBy(*group).agg(F.min("place").alias("first"), F.count(F.when(~F.col("cut_off"), 1)).alias("n"),
                                     F.first("short_line_no").alias("short_line_no"))
    before = F.sum("n").over(Window.orderBy(*group)) - F.col("n")
    blocks = materialize(blocks.select(*group, "short_line_no", (before - F.col("first") + 1).alias("shift")))
    cut_off = F.coalesce(F.col("line_no") >= F.col("b.short_line_no"), F.lit(False))
    return (stored.alias("l").join(blocks.alias("b"), _same("l", "b", group))
            .select("l.*", "b.short_line_no", cut_off.alias("cut_off"), F.when(~cut_off, F.col("place") + F.col("shift")).alias("seq"))
            .drop("block", "place"))


def nth_field(lines: DataFrame, position: int) -> Column:
    """1-based field of split lines, stored or not; null when the line is shorter."""
    name = f"field_{position}"
    return F.col(name) if name in lines.columns else field(F.col("fields"), position)


def readable_lines(lines: DataFrame) -> DataFrame:
    """Split lines that are read: non-empty and before the file's cut-off."""
    split = lines if "cut_off" in lines.columns else split_lines(lines)
    return split.filter((F.col("n_fields") > 0) & ~F.col("cut_off"))


def with_arrival(rows: DataFrame, lines: DataFrame) -> DataFrame:
    """Add when each row's feed line landed (``received_at``).

    Rows that have it already need no line; those without a place in a file are dropped either way.
    """
    if "received_at" in rows.columns:
        return rows.dropna(subset=["file_name", "line_no"])
    return rows.join(lines.select("file_name", "line_no", "received_at"), ["file_name", "line_no"])


def _split_for(lines: DataFrame, numbered: bool) -> DataFrame:
    """Readable lines with their fields and ``seq``.

    With ``numbered=False`` lines need not be stored in order and ``seq`` is
    null, for checks that never use it.
    """
    if not numbered:
        return readable_lines(lines).withColumn("seq", F.lit(None).cast("bigint"))
    return readable_lines(lines if "seq" in lines.columns else stored_split(lines))


def _numbers(offset: int) -> list:
    return ["file_name", "line_no", (F.col("seq") + offset).alias("seq")]


def parse_course_lines(lines: DataFrame, seq_offset: int = 0, numbered: bool = True) -> DataFrame:
    """Typed catalog records with their prerequisite lists."""
    lines = _split_for(lines, numbered)
    raw_term, raw_capacity = nth_field(lines, 3), nth_field(lines, 5)
    prereqs = (F.coalesce("more_fields", F.array().cast("array<string>")) if "more_fields" in lines.columns
               else F.slice("fields", 6, F.greatest(F.size("fields") - 5, F.lit(0))))
    return lines.select(
        *_numbers(seq_offset),
        nth_field(lines, 1).alias("course_id"),
        nth_field(lines, 2).alias("name"),
        raw_term.alias("raw_term"),
        parse_int_text(raw_term).alias("term_code"),
        nth_field(lines, 4).alias("instructor"),
        raw_capacity.alias("raw_capacity"),
        parse_int_text(raw_capacity).alias("capacity"),
        prereqs.alias("prereqs"),
        "n_fields")


def request_columns(lines: DataFrame) -> dict[str, Column]:
    """Typed columns of add/drop requests, from split lines."""
    op, raw_term = nth_field(lines, 1), nth_field(lines, 5)
    return {
        "op": op,
        "is_add": F.coalesce(op == "ADD", F.lit(False)),
        "student_id": nth_field(lines, 2),
        "student_name": nth_field(lines, 3),
        "course_id": nth_field(lines, 4),
        "raw_term": raw_term,
        "term_code": parse_int_text(raw_term),
        "n_fields": F.col("n_fields").cast("int"),
    }


def parse_add_drop_lines(lines: DataFrame, seq_offset: int = 0, numbered: bool = True) -> DataFrame:
    """Typed, ordered add/drop requests."""
    lines = _split_for(lines, numbered)
    return lines.select(*_numbers(seq_offset), *(column.alias(name) for name, column in request_columns(lines).items()))


def grade_value(raw_grade):
    """(grade, grade_ok) expressions for a raw grade text."""
    null_word = is_null_word(raw_grade)
    rounded = round_decimal_text(raw_grade)
    grade = F.when(null_word, F.lit(None).cast("int")).otherwise(rounded)
    grade_ok = F.when(null_word, F.lit(True)).otherwise(
        F.coalesce(rounded.between(0, 100), F.lit(False)))
    return grade, grade_ok


def parse_grade_lines(lines: DataFrame, seq_offset: int = 0, numbered: bool = True) -> DataFrame:
    """Typed, ordered grade lines with the validity of each grade text."""
    lines = _split_for(lines, numbered)
    raw_term, raw_grade = nth_field(lines, 2), nth_field(lines, 4)
    grade, grade_ok = grade_value(raw_grade)
    return lines.select(
        *_numbers(seq_offset),
        nth_field(lines, 1).alias("course_id"),
        raw_term.alias("raw_term"),
        parse_int_text(raw_term).alias("term_code"),
        nth_field(lines, 3).alias("student_id"),
        raw_grade.alias("raw_grade"),
        grade.alias("grade"),
        grade_ok.alias("grade_ok"),
        is_decimal_text(raw_grade).alias("is_number"))


PARSE_COURSE_COLUMNS = ["file_name", "line_no", "seq", "course_id", "name", "raw_term", "term_code",
                        "instructor", "raw_capacity", "capacity", "prereqs"]
PARSE_ADD_DROP_COLUMNS = ["file_name", "line_no", "seq", "op", "is_add", "student_id", "student_name",
                          "course_id", "raw_term", "term_code", "n_fields"]
PARSE_GRADE_COLUMNS = ["file_name", "line_no", "seq", "course_id", "raw_term", "term_code",
                       "student_id", "raw_grade", "grade", "grade_ok"]


def parse_course_feed(spark: SparkSession, root: str) -> DataFrame:
    """The catalog feed as typed offering records with prerequisite lists."""
    return parse_course_lines(read_feed(spark, root, "course_feed")).select(*PARSE_COURSE_COLUMNS)


def parse_add_drop_feed(spark: SparkSession, root: str) -> DataFrame:
    """The add/drop feed as typed requests in the order they take effect."""
    return parse_add_drop_lines(read_feed(spark, root, "add_drop_feed")).select(*PARSE_ADD_DROP_COLUMNS)


def parse_grade_feed(spark: SparkSession, root: str) -> DataFrame:
    """The grade feed as typed grade lines in the order they take effect."""
    return parse_grade_lines(read_feed(spark, root, "grade_feed")).select(*PARSE_GRADE_COLUMNS)


def _all_feeds_split(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for feed, label in FEED_LABELS.items():
        parts.append(split_lines(read_feed(spark, root, feed)).withColumn("feed", F.lit(label)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def feed_cutoff_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line that is not read because its file was cut off at a short line."""
    split = _all_feeds_split(spark, root)
    return (split.filter(F.col("cut_off"))
            .select("feed", "file_name", "line_no", "line",
                    (F.col("line_no") == F.col("short_line_no")).alias("is_short")))


def feed_file_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: arrival, line counts, empty lines, cut-off point and copies.

    Each feed is read once: one aggregate per (file, line) removes copies and
    counts them, and the per-file figures come from a second aggregate.
    """
    parts = []
    for feed, label in FEED_LABELS.items():
        raw = spark.read.schema(schemas.FEED_LINES).parquet(table_path(root, feed))
        lines = raw.groupBy("file_name", "line_no").agg(
            F.first("line").alias("line"), F.min("received_at").alias("received_at"),
            (F.count(F.lit(1)) - 1).alias("extra"))
        split = split_lines(lines)
        per_file = split.groupBy("file_name").agg(
            F.min("received_at").alias("received_at"),
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("is_empty"), 1)).alias("empty_lines"),
            F.sum("extra").alias("copies"),
            F.first("short_line_no", ignorenulls=True).alias("short_line_no"),
            F.count(F.when(F.col("cut_off"), 1)).alias("ignored_lines"),
            F.count(F.when(~F.col("is_empty") & ~F.col("cut_off"), 1)).alias("used_lines"),
        )
        parts.append(per_file.withColumn("feed", F.lit(label)))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(
        "feed", "file_name", "received_at",
        F.col("lines").cast("bigint"), F.col("empty_lines").cast("bigint"),
        F.col("copies").cast("bigint"), F.col("short_line_no").cast("bigint"),
        F.col("ignored_lines").cast("bigint"), F.col("used_lines").cast("bigint"))
