"""Quality rules whose thresholds follow the corpus instead of fixed cutoffs.

Each text is measured once. For every language and source, a quantile sketch
of each measure is a count per logarithmic bucket, so sketches merge by adding
counts and any order of merging gives the same result. A text is rejected where
a measure lies far above the upper quantile of its group. The fewer texts a group
has, the more its limits lean on those of its language, and these on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from storeledger.llm.columns import free_name
from storeledger.llm.hashing import Words, each_text, mix, runs, slices
from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Measures by which a text may be rejected, with the least spread that is assumed above a group's median.
SPREADS = {
    "symbol_share": 0.02,
    "mark_share": 0.03,
    "capital_share": 0.05,
    "repeated_share": 0.1,
    "duplicate_line_share": 0.1,
    "bar_share": 0.03,
}
#: Limits start from this quantile, so up to 15 % of odd texts in a group don't raise them.
UPPER = 0.85
#: How many spreads (from the median to that quantile) above it a measure may lie.
TOLERANCE = 5.0
#: A group with this many texts draws its limits half from its own sketch and half from the wider group.
BORROWED_TEXTS = 200
#: Buckets of the sketches grow by this factor, so a quantile is off by 1 % at most.
GROWTH = 1.02

SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_bars", "n_lines"]


def _per_text(flags: np.ndarray, words: Words) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return np.diff(total[words.text_starts])


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text inside runs of three words that the text holds twice or more."""
    hashes, text = words.hashes, words.text_of_word()
    covered = np.zeros(len(hashes) + 1, np.int64)
    three = runs(hashes, 3)
    if len(three):
        same_text = text[2:] == text[:-2]
        at = np.flatnonzero(same_text)
        keys = mix(three[at] + text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        held = keys[order]
        equal = held[1:] == held[:-1]
        twice = np.zeros(len(held), bool)
        twice[1:] |= equal
        twice[:-1] |= equal
        starts = at[order[twice]]
        covered[:-1] = np.bincount(np.concatenate([starts, starts + 1, starts + 2]), minlength=len(hashes))
    total = np.concatenate([[0], np.cumsum(covered[:-1] > 0)])
    return np.diff(total[words.first])


def measure_texts(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts named in ``COUNTS`` for each text."""
    words = Words(texts)
    buffer = words.buffer
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    letters = (buffer & 0xC0) != 0x80
    chars = np.concatenate([[0], np.cumsum(letters, dtype=np.int64)])
    in_words = np.concatenate([[0], np.cumsum(chars[words.ends] - chars[words.starts])])
    lines = [[line for line in text.split(b"\n") if line.strip()] for text in texts]
    return {
        "n_words": np.diff(words.first),
        "word_chars": np.diff(in_words[words.first]),
        "n_symbols": _per_text(is_symbol[buffer], words),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": _repeated_words(words),
        "n_marks": _per_text(buffer == ord("!"), words),
        "n_capitals": _per_text((buffer >= 65) & (buffer <= 90), words),
        "n_bars": _per_text(buffer == ord("|"), words),
        "n_lines": np.array([len(x) for x in lines], np.int64),
    }


def measured(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a struct column ``name`` of counts over the whole ``text``; a null text has no words."""
    counts = T.StructType([T.StructField(c, T.LongType()) for c in COUNTS])
    place = [f.name.lower() for f in docs.schema].index("text")

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [measure_texts(t) for t in slices(each_text(batch.column(place)))]
            columns = [pa.array(np.concatenate([p[c] for p in parts] or [np.zeros(0, np.int64)]), pa.int64()) for c in COUNTS]
            struct = pa.StructArray.from_arrays(columns, names=COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns, struct], names=[*batch.schema.names, name])

    return docs.mapInArrow(measure, T.StructType([*docs.schema.fields, T.StructField(name, counts)]))


def shares(counts: str) -> dict[str, Column]:
    """The measures behind ``SPREADS``, from a struct column of counts."""
    def per(n: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(f"{counts}.{n}").cast("double"), F.col(f"{counts}.{whole}")), F.lit(0.0))

    return {
        "symbol_share": per("n_symbols", "n_words"),
        "mark_share": per("n_marks", "n_words"),
        "capital_share": per("n_capitals", "word_chars"),
        "repeated_share": per("n_repeat_words", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "bar_share": per("n_bars", "n_words"),
    }


def failed_base(counts: str) -> Column:
    """Whether a text is too short or mostly repeats itself."""
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def _sketches(measures: DataFrame, counts: str) -> DataFrame:
    """Texts per logarithmic bucket of each measure: by language and source, by language, and overall.

    Texts that fail the base rules are left out, so they don't shape the limits.
    """
    each = F.explode(F.array(*[F.struct(F.lit(k).alias("measure"), v.alias("value")) for k, v in shares(counts).items()]))
    # Values up to 0.001 share the lowest bucket.
    bucket = F.when(F.col("m.value") > 1e-3, F.ceil(F.log(F.col("m.value") / 1e-3) / np.log(GROWTH))).otherwise(0)
    by = ["lang", "source", "measure", "bucket"]
    own = (
        measures.where(~failed_base(counts))
        .select("lang", "source", each.alias("m"))
        .select("lang", "source", "m.measure", bucket.cast("int").alias("bucket"))
        .groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    own = materialize(own.withColumn("level", F.lit(2)))
    merged = [own]
    for level, dropped in ((1, ["source"]), (0, ["lang", "source"])):
        wider = own.withColumns({c: F.lit(None).cast("string") for c in dropped})
        merged.append(wider.groupBy(*by).agg(F.sum("n").alias("n")).withColumn("level", F.lit(level)))
    return merged[0].unionByName(merged[1]).unionByName(merged[2])


def _limits(sketches: DataFrame) -> DataFrame:
    """For each group, its number of texts and the highest value that its own sketch allows of each measure."""
    group = ["level", "lang", "source", "measure"]
    whole = Window.partitionBy(*group)
    seen = F.sum("n").over(whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = sketches.select("*", seen.alias("seen"), F.sum("n").over(whole).alias("texts"))

    def quantile(share: float) -> Column:
        bucket = F.min(F.when(F.col("seen") >= share * F.col("texts"), F.col("bucket")))
        return F.when(bucket > 0, 1e-3 * F.pow(F.lit(GROWTH), bucket)).otherwise(0.0)

    spread = F.element_at(F.create_map(*[F.lit(x) for pair in SPREADS.items() for x in pair]), F.col("measure"))
    return (
        ranked.groupBy(*group, "texts")
        .agg(quantile(0.5).alias("middle"), quantile(UPPER).alias("upper"))
        .withColumn("limit", F.col("upper") + TOLERANCE * F.greatest(F.col("upper") - F.col("middle"), spread))
        .groupBy("level", "lang", "source", "texts")
        .pivot("measure", list(SPREADS))
        .agg(F.first("limit"))
    )


def _leaning(own: str, texts: str, wider: Column) -> Column:
    """A group's own limit, drawn towards the wider group's in proportion to how few texts it has."""
    share = F.col(texts) / (F.col(texts) + BORROWED_TEXTS)
    return F.coalesce(wider * F.pow(F.col(own) / wider, share), wider)


def group_limits(measures: DataFrame, counts: str) -> DataFrame:
    """Limits for every language and source in ``measures``."""
    limits = materialize(_limits(_sketches(measures, counts)))

    def at(level: int) -> DataFrame:
        names = [F.col(k).alias(f"{k}_{level}") for k in ("texts", *SPREADS)]
        return limits.where(F.col("level") == level).select(F.col("lang").alias("l"), F.col("source").alias("s"), *names)

    groups = measures.select("lang", "source").distinct()
    own, language = at(2), at(1).drop("s")
    joined = groups.join(own, groups.lang.eqNullSafe(own.l) & groups.source.eqNullSafe(own.s), "left").drop("l", "s")
    joined = joined.join(language, joined.lang.eqNullSafe(language.l), "left").drop("l")
    corpus = limits.where(F.col("level") == 0).first()  # one row

    def limit(measure: str) -> Column:
        overall = F.lit(corpus[measure] if corpus else None).cast("double")
        return _leaning(f"{measure}_2", "texts_2", _leaning(f"{measure}_1", "texts_1", overall))

    return joined.select(
        F.col("lang").alias("limit_lang"),
        F.col("source").alias("limit_source"),
        F.struct(*[limit(k).alias(k) for k in SPREADS]).alias("limits"),
    )


def judged(measures: DataFrame, counts: str, limits: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` by the limits of each row's language and source."""
    own = measures.lang.eqNullSafe(limits.limit_lang) & measures.source.eqNullSafe(limits.limit_source)
    within = None
    for name, value in shares(counts).items():
        fits = value <= F.col(f"limits.{name}")
        within = fits if within is None else within & fits
    joined = measures.join(limits, own, "left").withColumn("base_failed", failed_base(counts))
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(within, F.lit(True)))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    Needs ``text``, ``lang`` and ``source``, of which any may be null: a null
    text has no words and fails, and a null language or source is a group of
    its own. Repeated rows are judged alike.
    """
    counts = free_name(docs, "text_counts")
    narrow = materialize(measured(docs.select("lang", "source", "text"), "text_counts").drop("text"))
    limits = group_limits(narrow, "text_counts")
    wide = measured(docs, counts)
    own = wide["lang"].eqNullSafe(limits.limit_lang) & wide["source"].eqNullSafe(limits.limit_source)
    within = ~failed_base(counts)
    for name, value in shares(counts).items():
        within &= value <= limits.limits[name]
    return wide.join(limits, own).where(within).select(*[wide[c] for c in docs.columns])


def document_quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs``; see :func:`keep_good_documents` for odd rows."""
    narrow = docs.select("doc_id", "lang", "source", "text")
    measures = materialize(measured(narrow, "text_counts").drop("text"))
    out = judged(measures, "text_counts", group_limits(measures, "text_counts"))
    return out.select("doc_id", *[f"text_counts.{c}" for c in COUNTS[:5]], "base_failed", "kept")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdicts of all documents."""
    return document_quality(read_table(spark, folder, "documents"))
