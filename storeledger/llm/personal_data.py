"""Personal data in texts, and the terms beside it that would give it away.

Patterns find e-mail addresses, IP addresses, card numbers and phone numbers.
Each distinct value is a protected entity. The terms of the texts that hold it are
weighed by information: a term discloses an entity if their pointwise mutual
information over the corpus comes close to the entity's own information content,
that is, if texts with the term nearly always hold the entity. Where several
different texts support the link, such a term is removed from all texts, also
from those without the entity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.numbering import materialize
from storeledger.session import scratch_path
from storeledger.sources.tables import read_table

#: Kinds of personal data in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone"]
TERM = "term"

#: Each pattern finds the leftmost longest matches that the kind's checks can accept. Possessive repeats keep
#: long runs linear, and the conditions in front keep a match from starting inside a run that was rejected.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}

_LETTER = r"[\p{L}\p{M}]"
#: Shorter words aren't terms.
MIN_LETTERS = 3
#: Different texts in which a term must stand with an entity.
MIN_TEXTS = 3
#: Share of the entity's information content that a disclosing term carries.
DISCLOSURE = 0.9
#: Up to so many disclosing terms are sent to every task.
_FEW_TERMS = 100_000


def _no_spans(fields: str) -> Column:
    return F.expr(f"cast(array() as array<struct<{fields}>>)")


def matches(text: Column, pattern: Column) -> Column:
    """An array of (start, end, value) for each match, in code points."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    empty = _no_spans("start: int, end: int, value: string")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)), lambda v, g: F.struct(v.alias("value"), g.alias("gap")))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, step)["spans"]).otherwise(empty)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Whether the digits of ``value`` end in the right check digit."""
    reverse = F.split(F.reverse(digits(value)), "")
    doubled = F.transform(reverse, lambda d, i: d.cast("int") * (i % 2 + 1))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + F.when(d > 9, d - 9).otherwise(d))
    return total % 10 == 0


def _accepted(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(r"^(\d{1,2}|1\d\d|2[0-4]\d|25[0-5])$"))
    if kind == "card":
        return passes_luhn(value)
    if kind == "phone":
        return F.length(digits(value)).between(9, 15)
    return F.lit(True)


#: A character that each match holds; texts without it aren't searched further.
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def _spans_of(text: Column, number: int) -> Column:
    kind = KINDS[number]
    accepted = F.filter(matches(text, F.lit(PATTERNS[kind])), lambda s: _accepted(kind, s["value"]))
    spans = F.transform(accepted, lambda s: F.struct(s["start"], F.lit(number).alias("kind"), s["end"], s["value"]))
    none = _no_spans("start: int, kind: int, end: int, value: string")
    return F.when(F.contains(text, F.lit(_NEEDED[kind])), spans).otherwise(none)


def base_spans(text: Column) -> Column:
    """All accepted matches as an array of (start, kind number, end, value), in listing order."""
    return F.array_sort(F.flatten(F.array(*[_spans_of(text, n) for n in range(len(KINDS))])))


def replaced(text: Column, spans: Column, marks: Column) -> Column:
    """``text`` with ``marks[kind]`` in place of each span; overlapping spans are replaced together."""

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], marks[span["kind"]]).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap, mark).alias("out")
        )

    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace)
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def _words() -> Column:
    """The distinct words of ``text`` outside the spans in ``base``, as written."""
    blanks = F.array(*[F.lit(" ") for _ in KINDS])
    outside = F.when(F.size("base") > 0, replaced(F.col("text"), F.col("base"), blanks)).otherwise(F.col("text"))
    words = F.array_distinct(F.split(outside, r"[^\p{L}\p{M}]+"))
    return F.filter(words, lambda w: F.length(w) >= MIN_LETTERS)


def _entity(span: Column) -> Column:
    return F.concat_ws(":", span["kind"], F.lower(F.when(span["kind"] < 2, span["value"]).otherwise(digits(span["value"]))))


def disclosing_terms(found: DataFrame) -> DataFrame:
    """Each ``term`` that gives an entity away.

    ``found`` holds a ``row`` number, ``text_hash``, ``text`` and ``base`` for
    each text. Information is counted over all rows; support, over distinct
    texts, so that copies of one text don't make a link.
    """
    terms = F.array_distinct(F.transform(_words(), F.lower)).alias("terms")
    holding = found.where(F.size("base") > 0)
    held = holding.select("row", "text_hash", F.explode(F.array_distinct(F.transform("base", _entity))).alias("entity"))
    # Copies of a text have the same terms, so one of them stands for all.
    by_text = materialize(held.groupBy("entity", "text_hash").agg(F.count("*").alias("rows"), F.min("row").alias("row")))
    entities = by_text.groupBy("entity").agg(F.sum("rows").alias("entity_texts"), F.count("*").alias("support"))
    entities = materialize(entities.where(F.col("support") >= MIN_TEXTS).drop("support"))
    together = by_text.join(entities, "entity").join(holding.select("row", terms), "row")
    pairs = together.select("entity", "entity_texts", "rows", F.explode("terms").alias("term"))
    pairs = pairs.groupBy("entity", "entity_texts", "term").agg(F.sum("rows").alias("together"), F.count("*").alias("support"))
    pairs = materialize(pairs.where(F.col("support") >= MIN_TEXTS))
    texts = found.where(F.col("text").isNotNull())
    counts = texts.select(F.explode(terms).alias("term")).groupBy("term").agg(F.count("*").alias("term_texts"))
    n = F.lit(float(max(texts.count(), 2)))
    information = F.log(n / F.col("entity_texts"))
    mutual = F.log(n * F.col("together") / (F.col("entity_texts") * F.col("term_texts")))
    weighed = pairs.join(counts, "term")
    return weighed.where((information > 0) & (mutual >= DISCLOSURE * information)).select("term").distinct()


def personal_spans(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``base`` and ``terms``: what the patterns find, and the disclosing terms.

    A null text is empty and has neither. Repeated rows stay. Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.col("text").cast("string"))
    base = base_spans(F.coalesce("text", F.lit("")))
    path = scratch_path(spark, "personal-data")
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", base.alias("base"))
    found.withColumn("row", F.monotonically_increasing_id()).write.parquet(path, compression="zstd")
    found = spark.read.parquet(path)
    disclosing = materialize(disclosing_terms(found))
    n = disclosing.count()
    none = _no_spans("start: int, kind: int, end: int")
    if n == 0:
        return found.select("doc_id", "text_hash", "base", none.alias("terms"))
    if n <= _FEW_TERMS:
        disclosing = F.broadcast(disclosing)
    words = found.select("row", F.explode(_words()).alias("word"))
    forms = words.join(disclosing, F.lower("word") == F.col("term")).groupBy("row").agg(F.collect_set("word").alias("forms"))
    pattern = F.concat(F.lit(f"(?<!{_LETTER})(?:"), F.array_join("forms", "|"), F.lit(f")(?!{_LETTER})"))
    free = F.filter(
        matches(F.col("text"), pattern),
        lambda w: ~F.exists("base", lambda s: (s["start"] < w["end"]) & (w["start"] < s["end"])),
    )
    terms = F.transform(free, lambda w: F.struct(w["start"], F.lit(len(KINDS)).alias("kind"), w["end"]))
    terms = F.when(F.col("forms").isNotNull(), terms).otherwise(none)
    return found.join(forms, "row", "left").select("doc_id", "text_hash", "base", terms.alias("terms"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span in order, joined by commas."""
    names = F.array(*[F.lit(k) for k in [*KINDS, TERM]])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])))


def _all_spans() -> Column:
    base = F.transform("base", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return F.array_sort(F.concat(base, "terms"))


def without_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span in ``text`` replaced by its kind in angle brackets.

    Overlapping spans are replaced together. A column ``n_chars`` gets the new
    length. Other columns and texts without findings are unchanged.
    """
    spans = personal_spans(docs).where((F.size("base") > 0) | (F.size("terms") > 0))
    spans = spans.select("text_hash", _all_spans().alias("spans")).dropDuplicates(["text_hash"])
    # Whole rows travel in a column of their own, so their names can't clash with others.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, F.xxhash64("text").alias("text_hash")).join(spans, "text_hash", "left")
    names = F.array(*[F.lit(f"<{k}>") for k in [*KINDS, TERM]])
    given = F.col("row.text").cast("string")
    text = F.when(F.col("spans").isNull(), given).otherwise(replaced(given, F.col("spans"), names))
    rows = rows.select("row", "spans", text.alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("spans").isNull(), F.col("row.n_chars")).otherwise(F.length("text"))
        changed["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return rows.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts by kind, a digest of what the patterns find, and all spans."""
    spans = personal_spans(read_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(KINDS)
    ]
    return spans.select(
        "doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(_all_spans()).alias("spans")
    )
