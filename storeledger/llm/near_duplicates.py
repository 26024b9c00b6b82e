"""Documents whose sets of word shingles are nearly equal, in connected groups.

One hash function orders all shingles. A document retains the lowest of its
hashes, and the inverted lists of retained values find the pairs that overlap.
Two documents with a Jaccard similarity of at least ``s`` differ in at most
``1 - s`` of either's shingles, so retaining one value more than that share
misses no pair. Estimates from sketches remove most chance pairs; the full sets
decide.

Very frequent shingles would make lists of unrelated documents. Leaving out the
same values everywhere keeps the argument valid for what remains of each set.
Documents that consist of frequent shingles almost only are listed by those
after all, but compared with the central document of their cluster first, and
with others only across the components found by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.filters import hash_filter, may_hold
from storeledger.llm.hashing import Words, each_text, mix, runs, signed, slices
from storeledger.operators.components import linked_components
from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table

#: One distinct text in so many is searched for frequent shingles. The choice changes the work, never the result.
SAMPLED = 8
FREQUENT_IN_SAMPLE = 8
#: At most this many shingles, the most frequent ones, are left out of the lists.
MAX_FREQUENT = 1 << 17
#: Values in the sketches that estimate a pair's similarity.
SKETCH = 64
#: Signatures of 64 bits differ in about 5 at a similarity of 0.85 and in 32 by chance.
MAX_BITS = 20
#: Documents within so many bits of a central one are compared with it alone at first.
_CLUSTER_BITS = 16


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct 63-bit hashes of the runs of ``size`` words; a shorter text is one run, an empty one none."""
    return np.unique(runs(words, min(size, len(words))) >> np.uint64(1)) if len(words) else np.zeros(0, np.uint64)


def _signature(values: np.ndarray) -> int:
    """One bit of the lowest value in each of 64 ranges of the hashes."""
    if not len(values):
        return 0
    bins = (values >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = mix(values[first]) & np.uint64(1)
    return int(np.bitwise_or.reduce(bits << bins[first].astype(np.uint64)).astype(np.int64))


def _each_text(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for texts in slices(each_text(batch.column("text"))):
        words = Words(texts, lower=True)
        for i in range(len(texts)):
            yield shingle_set(words.of_text(i), size)


def frequent_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """Sorted hashes of the most frequent shingles in a sample of the distinct texts."""

    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in _each_text(batch, size):
                yield pa.RecordBatch.from_arrays([pa.array(signed(values))], names=["value"])

    sample = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0).dropDuplicates(["text"])
    counts = sample.mapInArrow(explode, "value long").groupBy("value").count()
    often = counts.where(F.col("count") >= FREQUENT_IN_SAMPLE).orderBy(F.desc("count"), "value").limit(MAX_FREQUENT)
    return np.sort(often.select("value").toPandas()["value"].to_numpy(np.int64).view(np.uint64))


def _set_id(values: np.ndarray) -> int:
    """A 63-bit digest that stands for a set of shingles; -1 for the empty one."""
    if not len(values):
        return -1
    return int.from_bytes(hashlib.blake2b(values.tobytes(), digest_size=8).digest(), "little") >> 1


def _described(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Each row's set: its size, digest, signature and retained values.

    A task gives the values of equal sets once, so a large group of copies adds
    at most a row for each task to an inverted list.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shared.value, set()
        for batch in batches:
            rows = []
            for values in _each_text(batch, size):
                n, key = len(values), _set_id(values)
                if key in seen or not n:
                    rows.append((n, key, 0, 0, None, None))
                    continue
                seen.add(key)
                at = np.minimum(np.searchsorted(common, values), len(common) - 1)
                rare = values[common[at] != values] if len(common) else values
                keep = n - -(-percent * n // 100) + 1
                often = signed(values[:keep]) if len(rare) < keep else None
                rows.append((n, key, _signature(values), len(rare), signed(rare[:keep]), often))
            columns = list(zip(*rows, strict=True)) or [()] * 6
            types = [*[pa.int64()] * 4, *[pa.list_(pa.int64())] * 2]
            arrays = [batch.column("doc_id"), batch.column("text_hash")]
            arrays += [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            names = ["doc_id", "text_hash", "n", "id", "bits", "n_rare", "retained", "frequent"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        describe,
        "doc_id long, text_hash long, n long, id long, bits long, n_rare long, retained array<long>, frequent array<long>",
    )


Columns = list[np.ndarray]
Pairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _paired(postings: DataFrame, pairs_of: Callable[..., Pairs]) -> DataFrame:
    """Distinct pairs of ids that ``pairs_of`` finds in columns sorted by ``value`` and ``id``.

    It gets whole lists, each with an id once.
    """
    names = ["value", *[c for c in postings.columns if c != "value"]]

    def emit(columns: Columns) -> Iterator[pa.RecordBatch]:
        value, ids = columns[:2]
        first = np.ones(len(value), bool)
        first[1:] = (value[1:] != value[:-1]) | (ids[1:] != ids[:-1])
        columns = [c[first] for c in columns]
        for a, b in pairs_of(*columns):
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def generate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64) for _ in names]
        for batch in batches:
            if batch.num_rows:
                held = [np.concatenate([h, batch.column(c).to_numpy()]) for h, c in zip(held, names, strict=True)]
                last = np.searchsorted(held[0], held[0][-1])
                yield from emit([c[:last] for c in held])
                held = [c[last:] for c in held]
        yield from emit(held)

    return postings.repartition("value").sortWithinPartitions("value", "id").mapInArrow(generate, "a long, b long").distinct()


def _alike(n: np.ndarray, bits: np.ndarray, i: np.ndarray | int, j: np.ndarray, percent: int) -> np.ndarray:
    sizes = 100 * np.minimum(n[i], n[j]) >= percent * np.maximum(n[i], n[j])
    return sizes & (np.bitwise_count((bits[i] ^ bits[j]).view(np.uint64)) <= MAX_BITS)


def _all_pairs(percent: int) -> Callable[..., Pairs]:
    def pairs(value: np.ndarray, ids: np.ndarray, n: np.ndarray, bits: np.ndarray) -> Pairs:
        step, at = 1, np.flatnonzero(value[1:] == value[:-1])
        while len(at):
            found = at[_alike(n, bits, at, at + step, percent)]
            yield ids[found], ids[found + step]
            step += 1
            at = at[at + step < len(value)]
            at = at[value[at] == value[at + step]]

    return pairs


def _each_list(value: np.ndarray) -> Iterator[np.ndarray]:
    bounds = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1], [True]])) if len(value) else []
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        if b - a > 1:
            yield np.arange(a, b)


def _central_pairs(value: np.ndarray, ids: np.ndarray, n: np.ndarray, bits: np.ndarray, n_rare: np.ndarray) -> Pairs:
    """Pairs of each document with the central one of its cluster: the one with the fewest shingles of its own."""
    for at in _each_list(value):
        left = at[np.lexsort((ids[at], -n[at], n_rare[at]))]
        while len(left) > 1:
            near = np.bitwise_count((bits[left] ^ bits[left[0]]).view(np.uint64)) <= _CLUSTER_BITS
            near[0] = False
            yield np.full(near.sum(), ids[left[0]]), ids[left[near]]
            near[0] = True
            left = left[~near]


def _crossing_pairs(percent: int) -> Callable[..., Pairs]:
    """Pairs between components that may be linked by frequent shingles alone.

    Documents with the same lowest value are paired in that value's list only.
    """

    def pairs(
        value: np.ndarray,
        ids: np.ndarray,
        n: np.ndarray,
        bits: np.ndarray,
        n_rare: np.ndarray,
        lowest: np.ndarray,
        component: np.ndarray,
    ) -> Pairs:
        shared = n - n_rare
        for at in _each_list(value):
            names, counts = np.unique(component[at], return_counts=True)
            for i in at[component[at] != names[np.argmax(counts)]]:
                low, high = np.minimum(shared[i], shared[at]), np.maximum(shared[i], shared[at])
                fits = 100 * low >= percent * (n_rare[i] + n_rare[at] + high)
                fits &= (lowest[i] != lowest[at]) | (value[i] == lowest[i])
                other = at[fits & (component[at] != component[i]) & _alike(n, bits, i, at, percent)]
                yield np.full(len(other), ids[i]), ids[other]

    return pairs


def _whole_sets(nodes: DataFrame, described: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """All shingles, in order, of the sets in ``nodes`` (id), from a new pass over the texts that may hold them."""
    hashes = described.join(nodes, "id").groupBy("id").agg(F.min("text_hash").alias("text_hash")).select("text_hash")
    shared = docs.sparkSession.sparkContext.broadcast(hash_filter(hashes))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, seen = shared.value, set()
        for batch in batches:
            held = may_hold(wanted, batch.column("text_hash").to_numpy())
            for values in _each_text(batch.filter(pa.array(held)), size):
                key = _set_id(values)
                if key not in seen:
                    seen.add(key)
                    shingles = pa.array([signed(values)], pa.list_(pa.int64()))
                    yield pa.RecordBatch.from_arrays([pa.array([key]), shingles], names=["id", "shingles"])

    texts = docs.where(F.col("text").isNotNull()).select("text", F.xxhash64("text").alias("text_hash"))
    found = texts.mapInArrow(collect, "id long, shingles array<long>")
    return materialize(found.join(nodes, "id").dropDuplicates(["id"]))


def _confirmed(pairs: DataFrame, described: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` whose whole sets are similar enough, after an estimate from the sketch of their union."""
    sets = _whole_sets(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), described, docs, size)

    def with_ends(pairs: DataFrame, name: str, values: Column) -> DataFrame:
        for end in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(end), values.alias(f"{name}_{end}")), end)
        return pairs

    lowest = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    common = F.size(F.array_intersect(F.array_intersect("sketch_a", "sketch_b"), lowest))
    share = percent / 100
    # At seven standard deviations, fewer than one in a hundred million pairs of just the asked similarity is lost.
    margin = 7 * (share * (1 - share) / SKETCH) ** 0.5
    likely = with_ends(pairs, "sketch", F.slice("shingles", 1, SKETCH)).where(common >= (share - margin) * F.size(lowest)).select("a", "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    either = F.size("shingles_a") + F.size("shingles_b") - both
    return with_ends(likely, "shingles", F.col("shingles")).where(100 * both >= percent * either).select("a", "b")


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's ``doc_id``, ``text_hash``, ``n_shingles`` and ``component``, a number for its group.

    Documents are linked if their sets of ``size``-word shingles, with A-Z in
    lower case, have a Jaccard similarity of at least ``percent`` hundredths;
    groups are what links connect. A shorter text is one shingle. Null and empty
    texts have none; their component is null. Repeated rows are exact copies.
    Columns other than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = materialize(_described(docs, size, percent, frequent_shingles(docs, size)))
    rare = described.select(F.explode("retained").alias("value"), "id", "n", "bits")
    lowest = F.try_element_at("frequent", F.lit(1)).alias("lowest")
    frequent = described.select(F.explode("frequent").alias("value"), "id", "n", "bits", "n_rare", lowest)
    pairs = _paired(rare, _all_pairs(percent)).unionByName(_paired(frequent.drop("lowest"), _central_pairs)).distinct()
    links = materialize(_confirmed(materialize(pairs), described, docs, size, percent))
    found = linked_components(links)

    named = frequent.join(found.withColumnRenamed("node", "id"), "id", "left")
    named = named.select("value", "id", "n", "bits", "n_rare", "lowest", F.coalesce("component", "id").alias("component"))
    crossing = materialize(_paired(named, _crossing_pairs(percent)))
    if not crossing.isEmpty():
        more = _confirmed(crossing, described, docs, size, percent)
        found = linked_components(links.unionByName(more))
    own = F.when(F.col("n") > 0, F.coalesce("component", "id")).alias("component")
    rows = described.select("doc_id", "text_hash", F.col("n").alias("n_shingles"), "n", "id")
    return rows.join(found.withColumnRenamed("node", "id"), "id", "left").select("doc_id", "text_hash", "n_shingles", own)


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest ``doc_id`` of each group stays.

    A null ``doc_id`` comes last. Null and empty texts all stay. Columns are unchanged.
    """
    groups = near_duplicate_groups(docs, size, percent).where(F.col("component").isNotNull())
    last = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    # Plain columns that say which row is meant. The join and the removal of repeated rows deal by them, so texts are shuffled once.
    named = [F.coalesce("doc_id", F.lit(0)).alias("named"), F.col("doc_id").isNull().alias("unnamed"), F.col("text_hash")]
    which = ["named", "unnamed", "text_hash"]
    chosen = groups.groupBy("component").agg(F.min(last).alias("best")).select("best.doc_id", "best.text_hash").select(*named)
    # Whole rows travel in a column of their own, so their names can't clash with others.
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)).alias("has_words")
    rows = docs.select(row, F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), has_words)
    rows = rows.select("row", "has_words", *named)
    kept = rows.where("has_words").join(chosen, which, "left_semi").dropDuplicates(which)
    return kept.select("row.*").unionByName(rows.where("not has_words").select("row.*"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document by three-word shingles at a similarity of 0.85."""
    groups = materialize(near_duplicate_groups(read_table(spark, folder, "documents"), size=3, percent=85))
    smallest = groups.where(F.col("component").isNotNull()).groupBy("component").agg(F.min("doc_id").alias("smallest"))
    component = F.coalesce("smallest", "doc_id")
    return groups.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")
    )
