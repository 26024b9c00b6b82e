"""Landing delivered CSV files into the typed wide sales table.

Deliveries arrive as rows of (path, arrived_at, content), one per file. Each
``.csv`` file is a header line and records binding the 50 wide columns by
position: comma separated, ``"`` quoting with doubled quotes inside, quoted
commas and newlines kept, LF or CRLF line ends. An empty unquoted field is
NULL; a quoted empty field is ''.

Splitting and typing are Spark SQL expressions: records are cut from a file's
text with a quote-aware regular expression (possessive, so long quoted text
never backtracks), fields the same way, and every value is checked against its
column type. Files are independent, so the work spreads over tasks by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeledger.functions.dates import parse_date_text
from storeledger.schemas import WIDE_COLUMNS, WIDE_NAMES
from storeledger.sources.tables import spread

# A record: quoted stretches (which may hold line breaks) or other characters, up to a line end.
# A return without a line feed belongs to its field. A quote that is never closed takes the rest of the file.
RECORD_PATTERN = r'((?:"(?:[^"]++|"")*+(?:"|\z)|[^"\r\n]++|\r(?!\n))*+)(?:\r?\n|\z)'
# A field: a comma, then a quoted value or an unquoted run without commas. Records are
# matched with one comma put in front, so every match is non-empty and none is skipped.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|(?!")[^,]*+)'
# A field of a record that may be broken: a comma, then quoted stretches or other characters up to the next one.
LOOSE_FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+(?:"|\z)|[^",]++)*+)'
INTEGER_TEXT = r"^-?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BYTE_ORDER_MARK = "\ufeff"
# Files named in a load error message, which also says where all bad records are.
ERROR_FILES_NAMED = 20


class IngestError(RuntimeError):
    """A delivery could not be loaded; nothing was published."""


def csv_deliveries(files: DataFrame) -> DataFrame:
    """Only deliveries whose path ends in ``.csv``."""
    return files.where(F.col("path").endswith(".csv"))


def split_records(files: DataFrame) -> DataFrame:
    """One row per record after the header: path, arrived_at, record_number (1-based) and text."""
    text = F.regexp_replace(F.col("content"), f"^{BYTE_ORDER_MARK}", "")
    records = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    # The pattern also matches the empty rest after the final line end; it is not a record.
    trimmed = F.when(
        (F.size(records) > 0) & (F.element_at(records, -1) == F.lit("")),
        F.slice(records, 1, F.greatest(F.size(records) - 1, F.lit(0))),
    ).otherwise(records)
    exploded = csv_deliveries(files).select("path", "arrived_at", F.posexplode(trimmed).alias("pos", "record"))
    return exploded.where(F.col("pos") > 0).select(
        F.col("path").alias("source_path"),
        "arrived_at",
        F.col("pos").cast("int").alias("record_number"),
        "record",
    )


def _field_value(raw: Column) -> Column:
    """Quoted text without its quotes and with doubled quotes undone; unquoted empty is NULL."""
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).when(raw == F.lit(""), F.lit(None)).otherwise(raw)


def loose_fields(record: Column) -> Column:
    """The fields of a record as far as they can be told apart, whether or not the record is good."""
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(LOOSE_FIELD_PATTERN), 1), _field_value)


def _typed(value: Column, type_: str) -> tuple[Column, Column]:
    """(typed value, problem text or NULL) of a field for a column type."""
    if type_ == "string":
        return value, F.lit(None).cast("string")
    if type_ == "int":
        ok = value.rlike(INTEGER_TEXT)
        typed = F.when(ok, value.try_cast("int"))
        problem = F.when(value.isNotNull() & typed.isNull(), F.lit("not a 32-bit integer"))
        return typed, problem
    if type_.startswith("decimal"):
        ok = value.rlike(NUMBER_TEXT)
        typed = F.when(ok, value.try_cast(type_))
        problem = F.when(value.isNotNull() & typed.isNull(), F.lit(f"not a number fitting {type_}"))
        return typed, problem
    if type_ == "date":
        typed = parse_date_text(value)
        problem = F.when(value.isNotNull() & typed.isNull(), F.lit("not a real day as yyyy-mm-dd or M/d/yyyy"))
        return typed, problem
    raise ValueError(type_)


def parse_records(records: DataFrame) -> DataFrame:
    """Typed wide columns plus ``problem`` (NULL for a good record) for each record.

    Fields are decoded once into an array; each column then types one
    element, which keeps the generated code of the projection small.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), F.col("record")), F.lit(FIELD_PATTERN), 1)
    fields = records.select(
        "source_path",
        "arrived_at",
        "record_number",
        "record",
        (F.array_join(raw, ",") == F.col("record")).alias("__whole"),
        F.size(raw).alias("__count"),
        F.transform(raw, _field_value).alias("__values"),
    )
    shape_ok = F.col("__whole") & (F.col("__count") == len(WIDE_COLUMNS))
    typed_cols = []
    problems = [
        F.when(~F.col("__whole"), F.lit("malformed quoting")),
        F.when(
            F.col("__count") != len(WIDE_COLUMNS),
            F.concat(F.lit(f"expected {len(WIDE_COLUMNS)} fields, got "), F.col("__count").cast("string")),
        ),
    ]
    for i, (name, type_) in enumerate(WIDE_COLUMNS):
        value = F.when(shape_ok, F.col("__values")[i])
        typed, problem = _typed(value, type_)
        typed_cols.append(typed.alias(name))
        problems.append(F.when(problem.isNotNull(), F.concat(F.lit(f"column {name}: "), problem)))
    return fields.select(
        "source_path",
        "arrived_at",
        "record_number",
        "record",
        *typed_cols,
        F.coalesce(*problems).alias("problem"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Every record of the ``.csv`` deliveries, typed, with its ``problem`` (NULL when good)."""
    return parse_records(split_records(spread(files) if not files.isStreaming else files))


def staged_records(files: DataFrame, folder: str) -> DataFrame:
    """:func:`parse_files`, written once to the new ``folder`` and read from there."""
    parse_files(files).write.mode("errorifexists").parquet(folder)
    return files.sparkSession.read.parquet(folder)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) rows of parsed records."""
    good = parsed.where(F.col("problem").isNull()).select(*WIDE_NAMES, "source_path", "record_number")
    bad = parsed.where(F.col("problem").isNotNull()).select(
        "source_path", "record_number", "record", F.col("problem").alias("reason")
    )
    return good, bad


def land_files(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good, quarantined) records of the ``.csv`` deliveries.

    good: the 50 wide columns, source_path and record_number.
    quarantined: source_path, record_number, record (raw text) and reason.
    """
    return split_parsed(parse_files(files))


def file_counts(files: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Per ``.csv`` delivery: records, good records and bad records (header-only files give 0).

    ``parsed`` may be a stored copy of :func:`parse_files` of ``files``.
    """
    parsed = (parse_files(files) if parsed is None else parsed).groupBy("source_path").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("problem").isNull(), 1)).alias("good_records"),
        F.count(F.when(F.col("problem").isNotNull(), 1)).alias("bad_records"),
    )
    paths = csv_deliveries(files).select(F.col("path").alias("source_path"))
    return paths.join(parsed, "source_path", "left").select(
        "source_path",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("records", "good_records", "bad_records")],
    )


def require_files(files: DataFrame) -> None:
    """Raise :class:`IngestError` if there is no ``.csv`` delivery."""
    if csv_deliveries(files).isEmpty():
        raise IngestError("no .csv file was delivered")


def require_good(parsed: DataFrame, staged_at: str) -> None:
    """Raise :class:`IngestError` if any of the ``parsed`` records is bad; ``staged_at`` is where they are stored."""
    bad = parsed.where(F.col("problem").isNotNull()).groupBy("source_path").count()
    named = bad.orderBy("source_path").limit(ERROR_FILES_NAMED).collect()
    if named:
        listed = ", ".join(f"{r.source_path} ({r['count']} bad)" for r in named)
        raise IngestError(f"bad records in {bad.count()} file(s): {listed}; all are kept, with reasons, in {staged_at}")
