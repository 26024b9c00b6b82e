"""Documents whose SimHash fingerprints differ in few bits, in connected groups.

A fingerprint holds one bit for each bit position of the text's shingle hashes:
the value that more than half of them have there. Similar texts share most
shingles, so their fingerprints differ in few bits.

Pairs within two bits are found by a multi-index over the fingerprint's two
halves. Either the high halves differ in at most one bit or the low halves are
equal, so looking up the small Hamming ball around the high half and the low
half itself meets every such pair, and the complete distance decides.
Halves that very many fingerprints share are looked up together with quarters of
what remains, by the same argument, so no list can hold more than 65,536.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.operators.components import linked_components
from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table

HASH_SEED = 42
#: The index looks up halves and quarters in a way that is complete for this distance.
MAX_BITS = 2
#: Halves shared by more distinct fingerprints are looked up with a quarter of the other half. Links are the same.
CROWDED = 1000

_GAPS = re.compile(rb"[\x20\x09-\x0D]+")
#: Shingles whose bits are counted at once, to bound a task's memory in very long texts.
_SHINGLES_AT_ONCE = 1 << 15


def fingerprint(text: bytes | None, size: int = 3) -> int:
    """The 64 bits of a UTF-8 text as an unsigned number.

    A-Z count as lower case. A text of fewer than ``size`` words is one shingle;
    a null text or one without words has fingerprint zero.
    """
    words = _GAPS.sub(b" ", (text or b"").lower()).strip(b" ")
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    n = max(1, len(gaps) + 2 - size)
    starts = np.concatenate([[0], gaps + 1])[:n]
    ends = np.concatenate([gaps, [len(words)]])[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, _SHINGLES_AT_ONCE):
        ranges = zip(starts[at : at + _SHINGLES_AT_ONCE].tolist(), ends[at : at + _SHINGLES_AT_ONCE].tolist(), strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(words[a:b], HASH_SEED) for a, b in ranges], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, size: int = 3) -> DataFrame:
    """Each row's ``doc_id`` and ``bits``, its fingerprint as a signed long."""

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = (fingerprint(text.as_py(), size) for text in batch.column("text").cast(pa.large_binary()))
            signed = np.fromiter(bits, np.uint64, batch.num_rows).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed)], names=["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, bits long")


def _part(bits: str, first: int, width: int) -> Column:
    """``width`` bits from bit ``first`` on, counted from the lowest."""
    return F.shiftrightunsigned(bits, first).bitwiseAND(F.lit((1 << width) - 1))


def _ball(value: Column, width: int) -> Column:
    """``value`` and what differs from it in one of its ``width`` bits."""
    return F.array(value, *[value.bitwiseXOR(F.lit(1 << i)) for i in range(width)])


def _entries(bits: DataFrame) -> DataFrame:
    """Where a fingerprint stands in the index: under its high half and under its low half."""
    halves = F.array(*[F.struct(F.lit(low).alias("part"), _part("bits", low, 32).alias("value")) for low in (32, 0)])
    return bits.select("bits", F.inline(halves))


def _lookups(bits: DataFrame) -> DataFrame:
    """Where a fingerprint looks for others: in the ball around its high half and under its low half."""
    high = F.transform(_ball(_part("bits", 32, 32), 32), lambda v: F.struct(F.lit(32).alias("part"), v.alias("value")))
    low = F.array(F.struct(F.lit(0).alias("part"), _part("bits", 0, 32).alias("value")))
    return bits.select("bits", F.inline(F.concat(high, low)))


def _refined(rows: DataFrame, look_up: bool) -> DataFrame:
    """``rows`` of a crowded half with quarters of the other half: as entries, or as lookups around the first."""

    def quarter(first: int, around: bool) -> Column:
        value = F.when(F.col("part") == 32, _part("bits", first, 16)).otherwise(_part("bits", 32 + first, 16))
        values = _ball(value, 16) if around else F.array(value)
        return F.transform(values, lambda v: F.struct(F.lit(first).alias("quarter"), v.alias("rest")))

    return rows.select("bits", "part", "value", F.inline(F.concat(quarter(16, look_up), quarter(0, False))))


def close_pairs(bits: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints in the column ``bits`` that differ in at most two bits.

    A pair may come more than once.
    """
    entries, lookups = _entries(bits), _lookups(bits)
    full = materialize(entries.groupBy("part", "value").count().where(F.col("count") > crowded).drop("count"))

    def matches(table: DataFrame, asked: DataFrame, key: list[str]) -> DataFrame:
        found = table.withColumnRenamed("bits", "b").join(asked.withColumnRenamed("bits", "a"), key)
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
        return found.where((F.col("a") < F.col("b")) & near).select("a", "b")

    half = ["part", "value"]
    if full.isEmpty():
        return matches(entries, lookups, half)
    dense = matches(
        _refined(entries.join(full, half, "left_semi"), look_up=False),
        _refined(lookups.join(full, half, "left_semi"), look_up=True),
        [*half, "quarter", "rest"],
    )
    return matches(entries.join(full, half, "left_anti"), lookups, half).unionByName(dense)


def simhash_groups(docs: DataFrame, size: int = 3) -> DataFrame:
    """Each row's ``doc_id``, ``bits`` and ``component_id``, the smallest ``doc_id`` that links reach from it.

    Rows whose fingerprints differ in at most two bits are linked, those with
    fingerprint zero like any others. Repeated rows are copies. A null
    ``doc_id`` counts only if a group has no other. Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    rows = materialize(fingerprints(docs, size))
    distinct = materialize(rows.groupBy("bits").agg(F.min("doc_id").alias("first")))
    found = linked_components(close_pairs(distinct.select("bits"))).withColumnRenamed("node", "bits")
    named = distinct.join(found, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = named.join(smallest, "component").select("bits", "component_id")
    return rows.join(groups, "bits").select("doc_id", "bits", "component_id")


def group_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document over three-word shingles, in hexadecimal, and its group."""
    groups = simhash_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
