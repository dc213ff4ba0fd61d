"""Feed bodies with unusual but valid markup lose no items, and text keeps its characters."""

import datetime as dt

from pyspark.sql import functions as F
from topicloom.operators.sequence import with_row_number
from topicloom.sources import csv_io

# Made-up feed bodies.
ITEM = "<item><title>{}</title><link>http://x/{}</link></item>"
HEAD = '<?xml version="1.0" encoding="{}"?>'


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, 'a "b", \\ c\nd'), (4, " x "), (5, '"')]
    path = csv_io.write_csv(spark.createDataFrame(rows, "id int, text string"), str(tmp_path / "csv"))
    assert sorted(map(tuple, csv_io.read_csv(spark, path, "id int, text string").collect())) == rows


def test_row_numbers_have_no_gaps(spark):
    rows = spark.range(5000).withColumn("k", F.xxhash64("id")).repartition(40)
    got = with_row_number(rows, ["k"], "n", num_partitions=23).orderBy("k").collect()
    assert [r.n for r in got] == list(range(1, 5001))
