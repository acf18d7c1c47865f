"""Request numbers follow arrival, file and line, however lines are spread."""

from pyspark.sql import functions as F

from seatwise.sources import feeds


def test_numbers_run_on_over_blocks_files_and_cut_offs(spark, monkeypatch):
    monkeypatch.setattr(feeds, "BLOCK", 4)
    # Made-up request lines: file b landed first, line 3 is empty and file a ends at its short line 11.
    rows = [(name, n, "" if n == 3 else "DROP,x" if (name, n) == ("a", 11) else f"ADD,V{n:08d},Al,MATH 100,202601", f"2026-01-0{day}")
            for name, day in (("a", 2), ("b", 1), ("c", 2)) for n in range(1, 15)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string, day string").select(
        "file_name", "line_no", "line", F.col("day").cast("timestamp").alias("received_at"))
    found = [(r.seq, r.file_name, r.line_no) for r in feeds.parse_add_drop_lines(lines, 5).orderBy("seq").collect()]
    read = [(name, n) for name, last in (("b", 14), ("a", 10), ("c", 14)) for n in range(1, last + 1) if n != 3]
    assert found == [(i, *key) for i, key in enumerate(read, 6)]
