"""The CSV export reader against Python's csv module on odd files.

All names, emails and addresses below are made up for the test.
"""

import csv
import io
import os

import pytest

from saleskit.schema import TEXT_COLUMNS
from saleskit.sources import csv_export

HEADER = ",".join(TEXT_COLUMNS)
GOOD = '1,7,Ann Lee,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,1 Main St'

FILES = {
    "a.csv": ("﻿" + HEADER + "\n" + GOOD + "\n"
              '2,7,"Lee, Ann",ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,"Delivered","1 Main St\nApt 2"\n'
              '3,7,"Say ""hi""",,05/03/2024,11,"",10.00,2,20.00,cc, shipped ,NULL\n'
              "\n"
              "4,7,Ann,Lee,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,1 Main St\n"
              "5,7,short row\n"),
    "b.csv": (HEADER + "\r\n" + GOOD.replace("1,", "6,", 1) + "\r\n"
              '7,7,Ann,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,"2 High St\r\nFlat 3"\r\n'),
    # Quotes inside bare fields are data, also where they look like a pair or end a line.
    "d.csv": HEADER + "\n" + GOOD.replace("Books", '6" pipe') + "\n" + GOOD.replace("1,", "9,", 1).replace("1 Main St", 'Door 5"') + "\n"
              + GOOD.replace("Ann Lee", '"Ann" Lee "A"').replace("Books", f'"{chr(34) * 20_000}"') + "\n"
              + GOOD.replace("1 Main St", '"Floor 2\n5"" wide,"",\n\nend"') + "\n" + GOOD + "\n",
    "c.csv": HEADER + "\n" + '8,7,Ann,ann@x.com,05/03/2024,11,Books,10.00,2,20.00,cc,Delivered,"open quote\n',
}


def _expected(name, text):
    """Records by Python's csv module over the whole file; one whose quotes never close is malformed."""
    out, malformed, start = {}, set(), 1
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
    for fields in reader:
        if start > 1 and fields:
            if len(fields) == len(TEXT_COLUMNS) and not fields[-1].startswith("open quote"):
                out[(name, start)] = tuple(f if f != "" else None for f in fields)
            else:
                malformed.add((name, start))
        start = reader.line_num + 1
    return out, malformed


def _write(folder):
    os.makedirs(folder, exist_ok=True)
    for name, text in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)


def test_reader_matches_python_csv(spark, scratch):
    folder = scratch.removeprefix("file:")
    _write(folder)
    read = csv_export.read_export(spark, folder)
    got = {(r.file_name, r.line_no): tuple(r[c] for c in TEXT_COLUMNS) for r in read.records.collect()}
    want, bad = {}, set()
    for name, text in FILES.items():
        records, malformed = _expected(name, text)
        want.update(records)
        bad |= malformed
    assert got == want
    assert {(r.file_name, r.line_no) for r in read.malformed.collect()} == bad
    assert got[("a.csv", 3)][-1] == "1 Main St\nApt 2"
    assert got[("b.csv", 3)][-1] == "2 High St\r\nFlat 3"
    assert got[("a.csv", 5)][2] == 'Say "hi"' and got[("a.csv", 5)][6] is None
    assert got[("a.csv", 5)][11] == " shipped " and got[("a.csv", 5)][12] == "NULL"


def test_joined_address_has_no_line_breaks(spark, scratch):
    folder = scratch.removeprefix("file:")
    _write(folder)
    read = csv_export.read_export(spark, folder)
    rows = {(r.file_name, r.line_no): r.customer_address for r in csv_export.with_joined_address(read.records).collect()}
    assert rows[("a.csv", 3)] == "1 Main St, Apt 2"
    assert rows[("b.csv", 3)] == "2 High St, Flat 3"
    assert all("\n" not in v and "\r" not in v for v in rows.values() if v is not None)


def _want_all():
    want, bad = {}, set()
    for name, text in FILES.items():
        records, malformed = _expected(name, text)
        want.update(records)
        bad |= malformed
    return want, bad


def test_reader_is_the_same_when_files_split_into_many_tasks(spark, scratch):
    folder = scratch.removeprefix("file:")
    _write(folder)
    keep = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "40")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        read = csv_export.read_export(spark, folder)
        assert read.records.rdd.getNumPartitions() >= 1
        got = {(r.file_name, r.line_no): tuple(r[c] for c in TEXT_COLUMNS) for r in read.records.collect()}
        bad = {(r.file_name, r.line_no) for r in read.malformed.collect()}
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    want, want_bad = _want_all()
    assert got == want
    assert bad == want_bad


def test_small_blocks_give_the_same_records(spark):
    files = spark.createDataFrame(list(FILES.items()), "file_name string, content string")
    lines = csv_export.numbered_lines(files)
    want = sorted(csv_export.split_records(lines).collect())
    for block_lines in (1, 2, 3):
        assert sorted(csv_export.split_records(lines, block_lines).collect()) == want
    read = csv_export.parse_export_files(files)
    got = {(r.file_name, r.line_no): tuple(r[c] for c in TEXT_COLUMNS) for r in read.records.collect()}
    assert got == _want_all()[0]


@pytest.mark.parametrize("encoding, line_end, bom", [("UTF-16LE", "\n", "\ufeff"), ("UTF-16BE", "\r\n", ""), ("ISO-8859-1", "\r\n", "")])
def test_other_dialects_give_the_same_values(spark, scratch, encoding, line_end, bom):
    folder = scratch.removeprefix("file:")
    os.makedirs(folder)
    rows = [r for name, text in FILES.items() for r in _expected(name, text)[0].values()]
    quoted = lambda v: '"' + v.replace('"', '""') + '"' if any(c in v for c in '\t"\r\n') else v
    lines = ['Sales "export', "\t".join(TEXT_COLUMNS), *("\t".join(quoted(v or "") for v in r) for r in rows), "too\tfew"]
    with open(os.path.join(folder, "x.txt"), "w", encoding=encoding, newline="") as file:
        file.write(bom + "".join(line + line_end for line in lines))
    read = csv_export.read_export(spark, folder, csv_export.Dialect(first_row=3, separator="\t", line_end=line_end, encoding=encoding))
    found = read.records.orderBy("line_no").collect()
    assert [tuple(r[c] for c in TEXT_COLUMNS) for r in found] == rows
    assert found[0].line_no == 3
    assert [(r.file_name, r.raw_text) for r in read.malformed.collect()] == [("x.txt", "too\tfew")]


def test_separators_that_quotes_or_line_ends_need_are_refused():
    with pytest.raises(ValueError):
        csv_export.Dialect(separator='"')
