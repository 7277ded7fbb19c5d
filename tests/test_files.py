"""File sources: raw loader files to numbered lines, CSV with inferred types, empty tables."""

import os
import random
import re
import tempfile

from pyspark.sql import functions as F

from strata.sources.files import create_empty_tables, read_csv_inferred, read_csv_typed, read_line_files
from strata.sources.tables import read_table, schema_of


def test_line_files_keep_order_and_blank_lines(spark):
    folder = tempfile.mkdtemp(prefix="strata-lines-")
    # Made-up loader files for the test.
    with open(os.path.join(folder, "b_001_flights.csv"), "w", encoding="utf-8") as f:
        f.write('DELETE,5\n\nCREATE,6,"Air, Inc",AAA,BBB,x,y,P1\n')
    with open(os.path.join(folder, "b_002_airports.csv"), "w", encoding="utf-8") as f:
        f.write("AAA,Alpha,Xland,true")
    got = sorted(map(tuple, read_line_files(spark, folder).collect()))
    assert got == [("b_001_flights.csv", 1, "DELETE,5"), ("b_001_flights.csv", 2, ""),
                   ("b_001_flights.csv", 3, 'CREATE,6,"Air, Inc",AAA,BBB,x,y,P1'),
                   ("b_002_airports.csv", 1, "AAA,Alpha,Xland,true")]


def test_every_kind_of_line_break_ends_a_line(spark, tmp_path):
    # Made-up loader files for the test.
    (tmp_path / "a.csv").write_bytes(b"one\r\ntwo\rthree\n\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    (tmp_path / "blank.csv").write_bytes(b"\n")
    got = sorted(map(tuple, read_line_files(spark, str(tmp_path)).collect()))
    assert got == [("a.csv", 1, "one"), ("a.csv", 2, "two"), ("a.csv", 3, "three"), ("a.csv", 4, ""), ("blank.csv", 1, "")]


def test_blocks_of_one_file_are_numbered_through(spark, tmp_path):
    # Made-up lines with mixed line breaks, cut into blocks at every place.
    pick = random.Random(4)
    text = "".join(pick.choice(["", "a", "bé", "long line"]) + pick.choice(["\n", "\r\n", "\r", "\n\n"]) for _ in range(60)) + "end"
    (tmp_path / "a.csv").write_bytes(text.encode())
    expected = [("a.csv", i, line) for i, line in enumerate(re.split("\r\n|\r|\n", text), 1)]
    options = {"spark.sql.files.maxPartitionBytes": None, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in options}
    try:
        for size in (7, 10, 101):
            for name, value in options.items():
                spark.conf.set(name, value or str(size))
            got = read_line_files(spark, str(tmp_path)).withColumn("task", F.spark_partition_id()).collect()
            assert sorted(tuple(r)[:3] for r in got) == expected
            assert len({r.task for r in got}) > 1
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_csv_typed_keeps_text_as_it_is(spark, tmp_path):
    # A made-up passenger list with text that looks like other types.
    (tmp_path / "p.csv").write_text('passenger_id,passenger_name\n007,NA\n1917, "x" \n"a\r\nb","say ""hi"", you "\n,null\n', newline="")
    got = [tuple(r) for r in read_csv_typed(spark, str(tmp_path), "passengers").collect()]
    assert got == [("007", "NA"), ("1917", ' "x" '), ("a\r\nb", 'say "hi", you '), (None, "null")]


def test_csv_inferred(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    with open(os.path.join(folder, "films.csv"), "w", encoding="utf-8") as f:
        f.write('name,budget,gross\n"A, the film",10.5,20\nB,,30\n')
    df = read_csv_inferred(spark, folder)
    assert dict(df.dtypes) == {"name": "string", "budget": "double", "gross": "int"}
    assert [tuple(r) for r in df.orderBy("name").collect()] == [("A, the film", 10.5, 20), ("B", None, 30)]


def test_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="strata-empty-")
    create_empty_tables(spark, folder, ["airports", "flights"])
    df = read_table(spark, folder, "flights")
    assert df.count() == 0 and df.schema == schema_of("flights")
