"""Packing tokenised documents into training sequences of a fixed length.

Best-fit decreasing: documents are taken from the longest to the shortest, and
each goes into the open sequence whose remaining capacity is the tightest fit.
A segment tree over the remaining capacities finds that sequence in logarithmic
time. Lengths are whole numbers up to the sequence length, so documents of one
length are interchangeable: the plan is made from the number of documents of
each length, which has at most as many rows as a sequence has tokens, and every
document then finds its place by its rank among those of its length.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.hashing import Words, each_text, slices
from storeledger.operators.numbering import materialize, number_rows
from storeledger.session import scratch_path
from storeledger.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0

#: How the vocabulary's byte-pair encoding splits a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKEN = "<|endoftext|>"
VOCABULARY = "byte_bpe_50k"

#: Texts are encoded in slices of about this many bytes.
_TEXT_BYTES = 3 << 20
#: Encoded stretches kept by a worker process before it starts afresh.
_KEPT_STRETCHES = 300_000
#: The regular expression of the fast encoder gives up on longer stretches.
_LONG_STRETCH = 50_000

#: Bytes behind a space with which a token always begins: printable ASCII, Latin, Greek, Cyrillic and Semitic letters.
_BEGINS_TOKEN = np.zeros(256, bool)
_BEGINS_TOKEN[[*range(0x21, 0x7F), *range(0xC3, 0xE0)]] = True

PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids", pa.binary())]
)


class StretchEncoder:
    """Token ids of many texts, encoding each distinct stretch of text once.

    The split pattern always parts a text before a space that touches a
    printable ASCII character, so a text's ids are those of the stretches
    between such spaces, one after another, and most stretches recur.
    """

    def __init__(self, folder: str):
        import tiktoken

        with open(os.path.join(folder, f"{VOCABULARY}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding(
            VOCABULARY, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL_TOKEN: len(ranks)}
        )
        self.token_bytes = np.zeros(len(ranks) + 1, np.int64)
        self.token_bytes[list(ranks.values())] = list(map(len, ranks))
        self.token_bytes[len(ranks)] = len(SPECIAL_TOKEN)
        self.folder = folder
        self.clear()

    def clear(self) -> None:
        self.places: dict[int, int] = {}  # a stretch's hash: where its ids begin in self.ids, and how many
        self.ids = np.zeros(0, np.uint32)

    def encode(self, text: bytes, in_stretches: bool = False) -> np.ndarray:
        """The ids of a text; ``in_stretches`` says that it is joined from short stretches, however long it is."""
        decoded = text.decode("utf-8", "replace")
        if in_stretches or len(text) < _LONG_STRETCH:
            return np.array(self.encoding.encode(decoded, allowed_special="all"), np.uint32)
        from tokenizers import Tokenizer

        exact = Tokenizer.from_file(os.path.join(self.folder, f"{VOCABULARY}.json"))
        return np.array(exact.encode(decoded, add_special_tokens=False).ids, np.uint32)

    def learn(self, keys: np.ndarray, buffer: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> None:
        """Encode new stretches; those that stay apart when joined take a single call."""
        raw, sizes = buffer.tobytes(), stops - starts
        apart = (buffer[starts] == 0x20) & (sizes > 1) & (sizes < _LONG_STRETCH)
        apart &= _BEGINS_TOKEN[buffer[np.minimum(starts + 1, len(buffer) - 1)]]
        cuts = zip(starts[apart].tolist(), stops[apart].tolist(), strict=True)
        ids = self.encode(b"".join([raw[a:b] for a, b in cuts]), in_stretches=True)
        ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(sizes[apart])) + 1
        single = [self.encode(raw[a:b]) for a, b in zip(starts[~apart].tolist(), stops[~apart].tolist(), strict=True)]
        lengths = np.concatenate([np.diff(ends, prepend=0), np.fromiter(map(len, single), np.int64, len(single))])
        places = (len(self.ids) + np.cumsum(lengths) - lengths) << 24 | lengths
        self.places.update(zip(np.concatenate([keys[apart], keys[~apart]]).tolist(), places.tolist(), strict=True))
        self.ids = np.concatenate([self.ids, ids, *single])

    def encode_texts(self, texts: list[bytes]) -> list[np.ndarray]:
        words = Words(texts)
        buffer = words.buffer
        printable = (buffer > 0x20) & (buffer < 0x7F)
        cut = buffer == 0x20
        cut[1:] &= printable[:-1] | np.append(printable[2:], False)
        text_ends = words.text_starts[1:] - 1  # the line feed behind each text isn't part of it
        cut[text_ends] = cut[words.text_starts[:-1]] = True
        starts = np.flatnonzero(cut)
        stops = np.append(starts[1:], len(buffer))
        behind = np.zeros(len(buffer), bool)
        behind[text_ends] = True
        empty = behind[starts]
        stops[empty] = starts[empty]
        hashes = words.hash_bytes(starts, stops)
        distinct, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.places) > _KEPT_STRETCHES:
            self.clear()
        keys = distinct.tolist()
        new = np.fromiter((k not in self.places for k in keys), bool, len(keys))
        self.learn(distinct[new], buffer, starts[first[new]], stops[first[new]])
        places = np.fromiter(map(self.places.__getitem__, keys), np.int64, len(keys))[place]
        offsets, lengths = places >> 24, places & 0xFFFFFF
        before = np.cumsum(lengths) - lengths
        total = int(lengths.sum())
        ids = self.ids[np.repeat(offsets - before, lengths) + np.arange(total)]
        text_at = np.append(before, total)[np.searchsorted(starts, words.text_starts)]
        return [ids[a:b] for a, b in zip(text_at[:-1], text_at[1:], strict=True)]


def cut_pieces(n_tokens: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: one, or a remainder followed by whole sequences."""
    head = n_tokens % capacity or min(n_tokens, capacity)
    return [(0, head), *((s, capacity) for s in range(head, n_tokens, capacity))]


def tokenised_pieces(docs: DataFrame, tokenizer_folder: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every document's token ids and end mark, in pieces of at most ``capacity`` ids.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out. A null
    or empty text is a document of its end mark alone. Repeated rows and null
    identifiers stay, each with its own pieces. ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StretchEncoder(tokenizer_folder)
        for batch in batches:
            row = 0
            doc_ids = batch.column(0).to_pylist()
            for texts in slices(each_text(batch.column(1)), _TEXT_BYTES):
                rows = []
                for ids in encoder.encode_texts(texts):
                    ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    for piece, (start, length) in enumerate(cut_pieces(len(ids), capacity)):
                        rows.append((doc_ids[row], piece, start, length, ids[start : start + length].tobytes()))
                    row += 1
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES
                )

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(encode, "doc_id long, piece int, start long, length int, ids binary")


class TightestFit:
    """A segment tree over remaining capacities that finds the smallest open one of at least a given size."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [False] * (2 * self.leaves)

    def mark(self, capacity: int, is_open: bool) -> None:
        node = capacity + self.leaves
        self.open[node] = is_open
        while node > 1:
            node //= 2
            self.open[node] = self.open[2 * node] or self.open[2 * node + 1]

    def find(self, size: int) -> int | None:
        node = size + self.leaves
        while not self.open[node]:
            while node % 2:  # a right child: nothing larger below its parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` documents of each length.

    Each row (length, first, last, per_sequence, sequence, offset) places the
    documents ranked ``first`` to ``last`` among those of that length:
    ``per_sequence`` of them side by side in each sequence from ``sequence``
    on, starting at ``offset``.
    """
    tree, pools, plan, opened = TightestFit(capacity), {}, [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            pools.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.find(length)
            if room is None:
                room, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            else:
                first, n = pools[room].pop()
                if not pools[room]:
                    tree.mark(room, False)
            each = room // length
            placed = min(left, n * each)
            full, rest = divmod(placed, each)
            plan.append((length, rank, rank + placed - 1, each, first, capacity - room))
            put(room - each * length, first, full)
            if rest:
                put(room - rest * length, first + full, 1)
            put(room, first + full + bool(rest), n - full - bool(rest))
            rank, left = rank + placed, left - placed
    return plan


def place_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    fixed = materialize(pieces)
    # At most one row for each length up to the capacity.
    counts = {r[0]: r[1] for r in fixed.groupBy("length").count().collect()}
    before, lower = {}, 0
    for length in sorted(counts):
        before[length] = lower
        lower += counts[length]
    plan = [
        (length, before[length] + first, before[length] + last, each, sequence, offset)
        for length, first, last, each, sequence, offset in best_fit_plan(counts, capacity)
    ]
    table = spark.createDataFrame(
        plan, "p_length int, p_first long, p_last long, p_each long, p_sequence long, p_offset long"
    )
    # In no order of their own, so that copies of a document go to different sequences where they can.
    ties = [F.xxhash64(*[c for c in fixed.columns if c != "length"]), *[c for c in fixed.columns if c != "length"]]
    numbered = number_rows(fixed, [F.col("length"), *ties], "p_number")
    rank = F.col("p_number") - 1
    fits = (F.col("length") == F.col("p_length")) & rank.between(F.col("p_first"), F.col("p_last"))
    k = rank - F.col("p_first")
    return numbered.join(F.broadcast(table), fits).select(
        *fixed.columns,
        (F.col("p_sequence") + F.floor(k / F.col("p_each"))).cast("long").alias("sequence_id"),
        (F.col("p_offset") + k % F.col("p_each") * F.col("length")).cast("long").alias("offset"),
    )


def packed_documents(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """Each piece of each document with its token ids, its ``sequence_id`` and its ``offset`` there.

    The ids are written once; only the pieces' lengths are sorted to find the places.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    numbered = tokenised_pieces(docs, tokenizer_folder).withColumn("row", F.monotonically_increasing_id())
    numbered.write.parquet(path, compression="zstd")
    pieces = spark.read.parquet(path)
    places = place_pieces(pieces.select("row", "doc_id", "piece", "length")).select("row", "sequence_id", "offset")
    return pieces.join(places, "row").select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids", "sequence_id", "offset"
    )


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all documents in sequences of 2,048 tokens, with a checksum of each piece's ids."""
    packed = packed_documents(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
