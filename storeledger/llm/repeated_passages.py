"""Removal of passages that occur more than once in a corpus.

The texts are cut into blocks, and each block's windows of words are looked up by
hash in the reference blocks that can share one. Runs of windows found there stand
for the long factors of a Lempel-Ziv parsing; no greedy parsing takes place. An index of anchors finds these. The anchor of a window of words is the
lowest hash of a short run inside it, so equal windows have equal anchors
wherever they stand. Among the blocks with an anchor, that of the text
with the lowest hash is the reference; every other
block with that anchor is parsed against it, and factors as long as a window are
duplicates at both ends.

Windows that reach across the boundaries of factors may still repeat in some
third block. They are compared by hash over the corpus, so nothing is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.filters import hash_filter, may_hold
from storeledger.llm.hashing import Words, mix, runs, signed, slices
from storeledger.operators.numbering import materialize
from storeledger.sources.tables import read_table

#: Words of a passage that counts as repeated.
WINDOW = 35
#: Words in the runs from which anchors are chosen.
ANCHOR = 16
#: Windows that start in one reference block.
BLOCK = 128
#: Pairs of blocks that a task parses at once.
PARSED_PAIRS = 1024
#: Texts put together again at once, to bound a task's memory.
KEPT_ROWS = 500
#: Bits of the filter for shared anchors. More anchors than that let more words travel than needed, never fewer.
ANCHOR_BITS = 1 << 26


def window_anchors(words: np.ndarray) -> np.ndarray:
    """The anchor of every window."""
    lowest, reach = runs(words, ANCHOR), 1
    wide = WINDOW - ANCHOR + 1
    if len(lowest) < wide:
        return lowest[:0]
    while 2 * reach <= wide:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    rest = wide - reach
    return np.minimum(lowest[:-rest], lowest[rest:]) if rest else lowest


def short_hashes(words: np.ndarray) -> np.ndarray:
    """Word hashes cut to 32 bits, which is plenty for windows of many words."""
    return words >> np.uint64(32)


class Slice:
    """Windows and reference blocks of the texts of one slice, laid out in arrays."""

    def __init__(self, texts: list[bytes], hashes: np.ndarray):
        words = Words(texts)
        self.words, lengths = short_hashes(words.hashes), np.diff(words.first)
        windows = np.maximum(lengths - WINDOW + 1, 0)
        blocks = -(-windows // BLOCK)
        self.text = np.repeat(np.arange(len(texts)), blocks)
        self.number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        self.start = words.first[:-1][self.text] + self.number * BLOCK
        self.windows = np.minimum(windows[self.text] - self.number * BLOCK, BLOCK)
        self.hash = hashes[self.text]
        # Blocks sort as their texts do, and two texts' blocks collide about as rarely as their hashes.
        self.block = self.hash + self.number

    def each_window(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block of every window, its place there, and its place in ``words``."""
        group = np.repeat(np.arange(len(self.block)), self.windows)
        inside = np.arange(len(group)) - (np.cumsum(self.windows) - self.windows)[group]
        return group, inside, self.start[group] + inside


def _new_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Slice]:
    """Slices of the texts in a task, each distinct one once."""
    seen: set[int] = set()
    for batch in batches:
        hashes = batch.column("text_hash").to_numpy()
        new = np.zeros(len(hashes), bool)
        new[np.unique(hashes, return_index=True)[1]] = True
        new &= np.fromiter((h not in seen for h in hashes.tolist()), bool, len(hashes))
        seen.update(hashes.tolist())
        column, at = batch.column("text").cast(pa.binary()), 0
        found, hashes = (column[i].as_py() for i in np.flatnonzero(new).tolist()), hashes[new]
        for texts in slices(found):
            yield Slice(texts, hashes[at : at + len(texts)])
            at += len(texts)


def _anchors(texts: DataFrame, shared: Broadcast | None = None) -> DataFrame:
    """The anchors of each block, the windows ``low`` to ``high`` that each is for, and whether such a window occurs twice there.

    With ``shared``, anchors that this filter doesn't hold are left out.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _new_slices(batches):
            group, inside, window = part.each_window()
            twice = _recurring(_keyed(runs(part.words, WINDOW)[window], group))
            anchors = window_anchors(part.words)[window]
            change = np.ones(len(group), bool)
            change[1:] = (anchors[1:] != anchors[:-1]) | (group[1:] != group[:-1]) | (twice[1:] != twice[:-1])
            first = np.flatnonzero(change)
            last = np.append(first[1:], len(group))[: len(first)] - 1
            if shared is not None:
                held = may_hold(shared.value, signed(anchors[first]))
                first, last = first[held], last[held]
            columns = {
                "anchor": signed(anchors[first]),
                "block": part.block[group[first]],
                "low": inside[first].astype(np.int32),
                "high": inside[last].astype(np.int32),
                "twice": twice[first],
            }
            yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})

    return texts.mapInArrow(find, "anchor long, block long, low int, high int, twice boolean")


def _block_words(texts: DataFrame, blocks: DataFrame, anchors: Broadcast) -> DataFrame:
    """The word hashes around shared anchors in the blocks of ``blocks``' only column, and in some others.

    They begin ``skipped`` words into the block, which begins at word ``start`` of the text.
    """
    shared = texts.sparkSession.sparkContext.broadcast(hash_filter(blocks))

    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _new_slices(batches):
            group, inside, window = part.each_window()
            held = may_hold(shared.value, part.block)[group] & may_hold(anchors.value, signed(window_anchors(part.words)[window]))
            at = np.flatnonzero(held)
            block, first, counts = np.unique(group[at], return_index=True, return_counts=True)
            starts, ends = window[at[first]], window[at[first + counts - 1]] + WINDOW
            skipped = inside[at[first]]
            words = part.words.astype(np.uint32)
            columns = {
                "block": pa.array(part.block[block]),
                "text_hash": pa.array(part.hash[block]),
                "start": pa.array(part.number[block] * BLOCK, pa.int32()),
                "skipped": pa.array(skipped, pa.int32()),
                "words": pa.array([words[a:b].tobytes() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
            }
            yield pa.RecordBatch.from_pydict(columns)

    found = texts.mapInArrow(collect, "block long, text_hash long, start int, skipped int, words binary")
    return found.repartition("block").dropDuplicates(["block"])


def _keyed(hashes: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within a group."""
    return mix(hashes + mix(group.astype(np.uint64)))


def _recurring(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


class Windows:
    """All windows of a column of word hashes: the row and place of each, and its hash."""

    def __init__(self, column: pa.Array):
        words = np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.uint64)
        lengths = pc.binary_length(column).to_numpy() // 4
        counts = np.maximum(lengths - WINDOW + 1, 0)
        self.row = np.repeat(np.arange(len(column)), counts)
        self.place = np.arange(len(self.row)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.hash = runs(words, WINDOW)[(np.cumsum(lengths) - lengths)[self.row] + self.place]
        self.key = _keyed(self.hash, self.row)

    def spans(self, marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, first word, end) of the words under runs of marked windows."""
        at = np.flatnonzero(marked)
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (np.diff(at) > 1) | (np.diff(self.row[at]) > 0)
        first, last = at[new[:-1]], at[new[1:]]
        return self.row[first], self.place[first], self.place[last] + WINDOW


def factors(own: Windows, source: Windows, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows lie inside the factors of each row from its reference, and which of the reference's those factors cover.

    Taking the longest factor at each word and going on behind it gives the same
    long factors as joining consecutive windows with consecutive places.
    In rows marked ``same``, a block is parsed against itself, and a window isn't its own source.
    """
    itself = same[own.row]
    found = np.where(itself, _recurring(own.key), np.isin(own.key, source.key))
    return found, np.isin(source.key, own.key[~itself])


def _parsed(texts: DataFrame, pairs: DataFrame, anchors: Broadcast) -> DataFrame:
    """Spans of words in the factors of each pair, and windows across their boundaries with a hash."""
    # Both joins read all columns of one shuffle, so Spark writes it once.
    blocks = _block_words(texts, pairs.select(F.explode(F.array("block", "reference"))), anchors)
    source = blocks.select(
        F.col("block").alias("reference"),
        F.col("text_hash").alias("source_hash"),
        (F.col("start") + F.col("skipped")).alias("source_start"),
        F.col("words").alias("source"),
    )
    # Only the words around the pair's anchors travel on to the reference.
    around = F.substring("words", 4 * (F.col("low") - F.col("skipped")) + 1, 4 * (F.col("high") - F.col("low") + WINDOW))
    joined = (
        pairs.join(blocks, "block")
        .select(
            "reference",
            (F.col("block") == F.col("reference")).alias("same"),
            "text_hash",
            (F.col("start") + F.col("low")).alias("start"),
            around.alias("words"),
        )
        .join(source, "reference")
        .drop("reference")
    )

    def spans(hashes: np.ndarray, starts: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        row, first, end = found
        rows = np.stack([hashes[row], starts[row] + first, starts[row] + end])
        rows = np.unique(rows, axis=1) if len(row) else rows
        arrays = [pa.array(rows[0]), *[pa.array(r.astype(np.int32)) for r in rows[1:]], pa.nulls(rows.shape[1], pa.int64())]
        return pa.RecordBatch.from_arrays(arrays, names=["text_hash", "first", "end", "hash"])

    def factor(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, PARSED_PAIRS):
                batch = whole.slice(at, PARSED_PAIRS)
                same = batch.column("same").to_numpy(zero_copy_only=False)
                hashes, starts = batch.column("text_hash").to_numpy(), batch.column("start").to_numpy()
                own, source = Windows(batch.column("words")), Windows(batch.column("source"))
                found, used = factors(own, source, same)
                yield spans(hashes, starts, own.spans(found))
                yield spans(
                    batch.column("source_hash").to_numpy(), batch.column("source_start").to_numpy(), source.spans(used)
                )
                across = np.flatnonzero(~found & ~same[own.row])
                first = (starts[own.row[across]] + own.place[across]).astype(np.int32)
                arrays = [hashes[own.row[across]], first, first + np.int32(WINDOW), signed(own.hash[across])]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["text_hash", "first", "end", "hash"])

    return joined.mapInArrow(factor, "text_hash long, first int, end int, hash long")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Spans (``first``, ``end``) of repeated words for each ``text_hash``; overlapping ones aren't joined."""
    texts = docs.where(F.col("text").isNotNull()).select(F.xxhash64("text").alias("text_hash"), "text")
    # Texts that share a passage agree on the text that it is copied from, so a block has few references.
    index = _anchors(texts).groupBy("anchor").agg(
        F.min("block").alias("reference"),
        (F.min("block") != F.max("block")).alias("shared"),
        F.max("twice").alias("repeats"),
    )
    index = materialize(index.where(F.col("shared") | F.col("repeats")).select("anchor", "reference"))
    shared = docs.sparkSession.sparkContext.broadcast(hash_filter(index.select("anchor"), ANCHOR_BITS))
    pairs = (
        _anchors(texts, shared)
        .join(index, "anchor")
        .where((F.col("block") != F.col("reference")) | F.col("twice"))
        .groupBy("block", "reference")
        .agg(F.min("low").alias("low"), F.max("high").alias("high"))
    )
    parsed = materialize(_parsed(texts, materialize(pairs), shared))
    inside = parsed.where(F.col("hash").isNull()).drop("hash")
    # A window can come from several pairs, so places are compared, not counted.
    boundary, place = parsed.where(F.col("hash").isNotNull()), F.xxhash64("text_hash", "first")
    twice = boundary.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where(F.col("a") != F.col("b"))
    across = boundary.join(twice.select("hash"), "hash").drop("hash")
    copies = texts.select("text_hash").groupBy("text_hash").count().where(F.col("count") > 1)
    whole = copies.select("text_hash", F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("end"))
    return inside.unionByName(across).unionByName(whole)


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, its remaining words joined by spaces.

    A word goes if a window of 35 words around it occurs anywhere else, in the
    same text too; all such occurrences go. Texts are judged as given. A null text
    has no words, and repeated rows are copies of each other. Columns other
    than ``doc_id`` and ``text`` are left out.
    """
    docs = docs.select("doc_id", F.col("text").cast("string"))
    spans = repeated_spans(docs).groupBy("text_hash").agg(F.collect_set(F.struct("first", "end")).alias("spans"))
    spans = materialize(spans.withColumnRenamed("text_hash", "span_hash"))
    shared = docs.sparkSession.sparkContext.broadcast(hash_filter(spans.select("span_hash")))
    kinds = f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, n_removed long, kept string"

    def may_repeat(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = may_hold(shared.value, batch.column("text_hash").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(held)], names=[*batch.schema.names, "held"])

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, KEPT_ROWS) for whole in batches for at in range(0, whole.num_rows, KEPT_ROWS)):
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                words = (text.as_py() or b"").split()
                total = len(words)
                if spans.is_valid and total >= WINDOW:
                    change = np.zeros(total + 1, np.int64)
                    ends = spans.values
                    np.add.at(change, ends.field("first").to_numpy(), 1)
                    np.add.at(change, np.minimum(ends.field("end").to_numpy(), total), -1)
                    free = np.cumsum(change[:-1]) == 0
                    words = [words[i] for i in np.flatnonzero(free).tolist()]
                rows.append((total, total - len(words), b" ".join(words).decode("utf-8")))
            columns = list(zip(*rows, strict=True)) or [()] * 3
            types = [pa.int64(), pa.int64(), pa.string()]
            arrays = [batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types, strict=True)]]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.withColumn("text_hash", F.coalesce(F.xxhash64("text"), F.lit(0)))
    flagged = rows.mapInArrow(may_repeat, f"doc_id {dict(docs.dtypes)['doc_id']}, text string, text_hash long, held boolean")
    none = F.lit(None).cast("array<struct<first: int, end: int>>").alias("spans")
    clean = flagged.where(~F.col("held")).select("doc_id", "text", none)
    cut = flagged.where("held").join(spans, F.col("text_hash") == F.col("span_hash"), "left").select("doc_id", "text", "spans")
    return clean.mapInArrow(keep, kinds).unionByName(cut.mapInArrow(keep, kinds))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 35 words that occur twice."""
    kept = without_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
