"""CSV records over several lines; the files are made up for the tests."""

import csv
import io
import random

import pyarrow as pa

from riskloom.sources.csv_records import _count_in_blocks, csv_records, parsed_records
from riskloom.sources.tables import read_table


def test_line_breaks_in_text_do_not_split_rows(spark, tmp_path):
    (tmp_path / "reason_codes.csv").write_text(
        'reason_code,feature,direction,reason_text\nR1,A,high,"Too\nhigh, ""really"""\nR2,B,low,Low\n', newline="")
    found = read_table(spark, str(tmp_path), "reason_codes").orderBy("reason_code").collect()
    assert [tuple(r) for r in found] == [("R1", "A", "high", 'Too\nhigh, "really"'), ("R2", "B", "low", "Low")]


def test_one_file_is_read_in_many_blocks(spark, tmp_path):
    rng = random.Random(3)
    words = ["a", 'say "no"', "line\nbreak", "x,y", "\n\n", "é", "", "cr\r\nlf"]
    rows = [[str(k), "".join(rng.choices(words, k=rng.randint(0, 12))), "end"] for k in range(3000)]
    text = io.StringIO()
    csv.writer(text, lineterminator="\r\n", quoting=csv.QUOTE_ALL).writerows([["id", "note", "last"], *rows])
    (tmp_path / "notes.csv").write_text(text.getvalue(), newline="", encoding="utf-8")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        assert spark.read.text(str(tmp_path / "notes.csv")).rdd.getNumPartitions() > 10
        found = parsed_records(csv_records(spark, str(tmp_path / "notes.csv"))).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted([int(r.id), r.note or "", r.last] for r in found) == [[int(a), b, c] for a, b, c in rows]
    assert not any(r.damaged_record for r in found)


def test_records_of_another_length_are_marked(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b\n1,2\n3\n\n4,5,6\n,\n")
    found = parsed_records(csv_records(spark, str(tmp_path / "t.csv"))).collect()
    assert {(r.record_text, r.damaged_record) for r in found} == {("1,2", False), ("3", True), ("4,5,6", True), (",", False)}


def test_lines_are_counted_across_batches_and_anew_in_each_block():
    # Made up for the test: a quoted text runs from the second line into the third, another into the next block.
    rows = [("f", 0, 0, "a", 0), ("f", 0, 1, 'b"', 1), ("f", 0, 2, '"', 1), ("f", 0, 3, '"c', 1), ("f", 9, 4, 'd"', 1), ("g", 9, 5, "e", 0)]
    table = pa.table(list(map(pa.array, zip(*rows))), names=["file", "block", "line", "value", "quotes"])
    for size in (1, 3, 6):
        found = pa.Table.from_batches(_count_in_blocks(iter(table.to_batches(max_chunksize=size))))
        assert found["above"].to_pylist() == [0, 0, 1, 2, 0, 0]
        assert found["if_outside"].to_pylist() == [1, 2, 2, 3, 1, 1] and found["if_inside"].to_pylist() == [0, 0, 1, 1, 0, 0]
