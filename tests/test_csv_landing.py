"""CSV landing against an independent character-by-character parser."""

import datetime
import itertools
import pathlib
from decimal import Decimal, InvalidOperation

import pytest
from pyspark.sql import functions as F
from storeledger.plans.star import keyed_sales
from storeledger.schemas import WIDE_COLUMNS, WIDE_NAMES
from storeledger.sources import csv_files

HEADER = ",".join(WIDE_NAMES)


def parse_csv(text):
    """Records of (fields, quoted flags) by a plain state machine."""
    if text.startswith("﻿"):
        text = text[1:]
    records, fields, quoted, field, in_quotes, was_quoted, i = [], [], [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                field.append(ch)
        elif ch == '"':
            in_quotes, was_quoted = True, True
        elif ch == ",":
            fields.append("".join(field)), quoted.append(was_quoted)
            field, was_quoted = [], False
        elif ch == "\n" or (ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n"):
            if ch == "\r":
                i += 1
            fields.append("".join(field)), quoted.append(was_quoted)
            records.append((fields, quoted))
            fields, quoted, field, was_quoted = [], [], [], False
        else:
            field.append(ch)
        i += 1
    if field or fields or was_quoted:
        fields.append("".join(field)), quoted.append(was_quoted)
        records.append((fields, quoted))
    return records


def typed(value, type_):
    """The value for a column type, or raise ValueError when it does not fit."""
    if value is None or type_ == "string":
        return value
    if type_ == "int":
        body = value[1:] if value.startswith("-") else value
        if not body.isdigit() or not body.isascii():
            raise ValueError(value)
        n = int(value)
        if not -(2**31) <= n < 2**31:
            raise ValueError(value)
        return n
    if type_.startswith("decimal"):
        try:
            d = Decimal(value).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        except InvalidOperation as exc:
            raise ValueError(value) from exc
        precision = int(type_[len("decimal(") :].split(",")[0])
        if abs(d) >= Decimal(10) ** (precision - 2) or "e" in value.lower() or "n" in value.lower():
            raise ValueError(value)
        return d
    if type_ == "date":
        for fmt, pattern_ok in (("%Y-%m-%d", len(value) == 10 and value[4] == "-"), ("%m/%d/%Y", "/" in value)):
            if pattern_ok:
                try:
                    return datetime.datetime.strptime(value, fmt).date()
                except ValueError:
                    pass
        raise ValueError(value)
    raise AssertionError(type_)


def brute_force_good(files):
    rows = []
    for path, content in files:
        if not path.endswith(".csv"):
            continue
        for number, (fields, quoted) in enumerate(parse_csv(content)[1:], start=1):
            if len(fields) != len(WIDE_COLUMNS):
                continue
            values = [f if (f or q) else None for f, q in zip(fields, quoted)]
            try:
                rows.append(tuple(typed(v, t) for v, (_, t) in zip(values, WIDE_COLUMNS)) + (path, number))
            except ValueError:
                continue
    return rows


def test_good_records_match_brute_force(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/sf0.01/sale_files.parquet")
    good, bad = csv_files.land_files(files)
    got = sorted(tuple(r) for r in good.collect())
    expected = sorted(brute_force_good([(r.path, r.content) for r in files.collect()]))
    assert len(got) == len(expected)
    assert got == expected


def _files(spark, items):
    # Made-up deliveries for the test.
    return spark.createDataFrame(
        [(p, datetime.datetime(2024, 11, 1, 8, 0, 0), c) for p, c in items], "path string, arrived_at timestamp, content string"
    )


def _record(**values):
    row = {n: "" for n in WIDE_NAMES}
    row.update(values)
    return ",".join(row[n] for n in WIDE_NAMES)


def test_quoting_line_ends_and_empty_values(spark):
    record = _record(id="7", customer_first_name='"A, ""B""\nC"', customer_last_name='""', sale_date="11/3/2024")
    content = "﻿" + HEADER.title() + "\r\n" + record.replace("\n", "\r\n", 0) + "\r\n"
    good, bad = csv_files.land_files(_files(spark, [("in/a.csv", content)]))
    rows = good.collect()
    assert bad.count() == 0 and len(rows) == 1
    r = rows[0]
    assert (r.id, r.customer_first_name, r.customer_last_name, r.customer_email) == (7, 'A, "B"\nC', "", None)
    assert r.sale_date == datetime.date(2024, 11, 3)
    assert (r.source_path, r.record_number) == ("in/a.csv", 1)


@pytest.mark.parametrize(
    "record, reason",
    [
        (_record(id="x"), "column id"),
        (_record(id="99999999999"), "column id"),
        (_record(sale_date="2/30/2024"), "column sale_date"),
        (_record(sale_total_price="123456789.00"), "column sale_total_price"),
        (_record() + ",extra", "expected 50 fields, got 51"),
        (",".join([""] * 40), "expected 50 fields, got 40"),
    ],
)
def test_bad_records_are_quarantined_with_a_reason(spark, record, reason):
    good, bad = csv_files.land_files(_files(spark, [("in/b.csv", HEADER + "\n" + _record(id="1") + "\n" + record + "\n")]))
    assert good.count() == 1
    rows = bad.collect()
    assert len(rows) == 1 and rows[0].record_number == 2 and rows[0].reason.startswith(reason)


def test_return_within_an_unquoted_field_stays_in_it(spark):
    content = HEADER + "\r\n" + _record(id="1", customer_first_name="A\rB") + "\r\n" + _record(id="2") + "\r\n"
    good, bad = csv_files.land_files(_files(spark, [("in/r.csv", content)]))
    assert bad.count() == 0
    assert {(r.id, r.customer_first_name) for r in good.collect()} >= {(1, "A\rB")} and good.count() == 2


def test_unclosed_quote_is_quarantined_with_its_whole_text(spark):
    # Made-up damage: the quote before the name is never closed.
    record = _record(id="2", customer_first_name='"Ann')
    last = _record(id="3", supplier_country='"Peru')
    files = [("in/q.csv", f"{HEADER}\n{_record(id='1')}\n{record}\nmore\n"), ("in/l.csv", f"{HEADER}\n{last}")]
    good, bad = csv_files.land_files(_files(spark, files))
    assert [r.id for r in good.collect()] == [1]
    found = {(r.source_path, r.record_number, r.record, r.reason) for r in bad.collect()}
    assert found == {
        ("in/q.csv", 2, f"{record}\nmore\n", "malformed quoting"),
        ("in/l.csv", 1, last, "malformed quoting"),
    }


def test_number_with_a_line_break_is_no_number(spark):
    rows = [_record(id='"12\n"'), _record(id="1", product_price='"1.50\n"')]
    good, bad = csv_files.land_files(_files(spark, [("in/n.csv", "\n".join([HEADER, *rows, ""]))]))
    assert good.count() == 0 and bad.count() == 2


def test_header_only_part_files_and_counts(spark):
    files = _files(
        spark,
        [
            ("in/empty.csv", HEADER + "\n"),
            ("in/cut.csv.part", HEADER + "\n" + _record(id="1")[:20]),
            ("in/two.csv", HEADER + "\n" + _record(id="1") + "\n" + _record(id="2")),
        ],
    )
    counts = {r.source_path: (r.records, r.good_records, r.bad_records) for r in csv_files.file_counts(files).collect()}
    assert counts == {"in/empty.csv": (0, 0, 0), "in/two.csv": (2, 2, 0)}


def test_good_plus_quarantined_equals_all_records(spark, data_dir):
    files = spark.read.parquet(f"{data_dir}/odd/sale_files.parquet")
    good, bad = csv_files.land_files(files)
    total = csv_files.file_counts(files).agg(F.sum("records")).collect()[0][0]
    assert good.count() + bad.count() == total
