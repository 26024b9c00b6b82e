"""Which tokens of two tokenizers stand for the same bytes, and how often over a corpus.

Both tokenizers cover a text byte by byte. ``pandas.merge_asof`` finds, for each
token's start, the token of the other side that covers it; both directions
together are the overlaps. Where two tokens begin at the same byte, all earlier
ones have ended, so such starts cut the tokens into the smallest groups that
stand for the same bytes.

Both tokenizers part a text before most spaces and line feeds, whatever stands
around them. A task therefore aligns each distinct stretch between such places
once, as a document of its own, and puts texts together from their stretches.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.llm.hashing import slices
from storeledger.llm.packing import SPLIT_PATTERN
from storeledger.session import scratch_path
from storeledger.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k"
PIECES = "piece_bpe_32k.model"
#: More than either vocabulary has ids; a pair is written as A's id times this, plus B's id.
_IDS = 1 << 20
#: Id pairs whose document counts are sent to all executors at once, some 60 MB; more take further passes over the links.
PAIRS_AT_ONCE = 1_000_000

_TEXT_BYTES = 4 << 20
#: Stretches that a task keeps, some 150 MB, before it starts afresh.
_KEPT_STRETCHES = 400_000
#: Line feeds and single spaces that are followed by printable ASCII or a Latin, Greek or Cyrillic letter.
_LINE_STARTS = re.compile(rb"\n(?=[!-~\xC3-\xDF])")
_WORD_STARTS = re.compile(rb" (?<!  )(?=[!-~\xC3-\xDF])")
#: Stretches that are encoded alike whatever other such stretch stands before or behind them.
_JOINS = re.compile(rb"[ \n][!-~\xC3-\xDF](?:[\x00-\xFF]{0,49998}[^ ])?")


class Tokenizer(NamedTuple):
    """How one side cuts texts into tokens.

    ``encode`` gives the ids of a text as it is cut behind a letter x,
    ``encode_long`` does so for texts of any length, and ``tokens`` holds each
    id's bytes.
    """

    encode: Callable[[bytes], np.ndarray]
    encode_long: Callable[[bytes], np.ndarray]
    tokens: np.ndarray
    sizes: np.ndarray


def _behind_x(encode: Callable[[str], list[int]]) -> Callable[[bytes], np.ndarray]:
    before = len(encode("x"))
    return lambda text: np.array(encode("x" + text.decode())[before:], np.int64)


def _with_tokens(encode: Callable, encode_long: Callable, tokens: list[bytes]) -> Tokenizer:
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    return Tokenizer(_behind_x(encode), _behind_x(encode_long), np.array([*tokens, None], object)[:-1], sizes)


@cache
def byte_level(folder: str) -> Tokenizer:
    """The byte-level vocabulary; the names of special tokens are ordinary text."""
    import tiktoken
    import tokenizers

    with open(os.path.join(folder, f"{BYTE_LEVEL}.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    fast = tiktoken.Encoding(BYTE_LEVEL, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    # The regular expression of the fast encoder gives up on very long runs.
    exact = tokenizers.Tokenizer.from_file(os.path.join(folder, f"{BYTE_LEVEL}.json"))
    exact.encode_special_tokens = True
    return _with_tokens(
        fast.encode_ordinary, lambda text: exact.encode(text, add_special_tokens=False).ids, sorted(ranks, key=ranks.get)
    )


@cache
def pieces(folder: str) -> Tokenizer:
    """The vocabulary of text pieces, which puts a space before every text."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    names = map(model.id_to_piece, range(model.get_piece_size()))
    tokens = [
        bytes([int(name[1:-1], 16)]) if model.is_byte(i) else name.replace("\u2581", " ").encode()
        for i, name in enumerate(names)
    ]
    return _with_tokens(model.encode, model.encode, tokens)


def encode_stretches(side: Tokenizer, stretches: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all stretches, one after another, and how many each has; none where tokens don't give back its bytes.

    Stretches that join safely take a single call.
    """
    lengths = np.zeros(len(stretches), np.int64)
    joins = np.fromiter((_JOINS.fullmatch(s) is not None for s in stretches), bool, len(stretches))
    together = [s for s, j in zip(stretches, joins.tolist(), strict=True) if j]
    text = b"".join(together)
    ids = side.encode(text)
    if b"".join(side.tokens[ids].tolist()) == text:
        ends = np.searchsorted(np.cumsum(side.sizes[ids]), np.cumsum([len(s) for s in together])) + 1
        lengths[joins] = np.diff(ends, prepend=0)
    else:
        joins[:], ids = False, ids[:0]
    single = []
    for i in np.flatnonzero(~joins).tolist():
        found = (side.encode if len(stretches[i]) < 50_000 else side.encode_long)(stretches[i])
        if b"".join(side.tokens[found].tolist()) == stretches[i]:
            single.append(found)
            lengths[i] = len(found)
    if not single:
        return ids, lengths
    # Ids of joined stretches come first; put all back in the stretches' order.
    first = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
    owner = np.repeat(first, lengths[first])
    return np.concatenate([ids, *single])[np.argsort(owner, kind="stable")], lengths


def token_table(side: Tokenizer, ids: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> pd.DataFrame:
    """One row for each token: its document, its ``start`` and its id; ``starts`` says where each document begins."""
    document = np.repeat(np.arange(len(lengths)), lengths)
    sizes = side.sizes[ids]
    before = np.cumsum(sizes) - sizes
    first = np.cumsum(lengths) - lengths
    own = before - np.append(before, 0)[first][document] + starts[document] if len(ids) else before
    return pd.DataFrame({"document": document, "start": own, "id": ids})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Each token of ``a`` and of ``b`` with the other side's token that covers its start, and with its group.

    Both need ``document``, ``start`` and ``id``, sorted by ``start``, where
    documents don't overlap. The result adds ``other`` and ``other_start``;
    both tables together hold all overlaps. Groups are numbered from 0 over
    all documents.
    """

    def covered(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        other = other.rename(columns={"id": "other"}).assign(other_start=other["start"])
        found = pd.merge_asof(own, other, on="start", by="document")
        return found.assign(group=np.cumsum(found["start"].to_numpy() == found["other_start"].to_numpy()) - 1)

    return covered(a, b), covered(b, a)


class Aligned(NamedTuple):
    """Stretches with their tokens of both sides in groups.

    ``counts`` has a row for each stretch: tokens of A, tokens of B, groups and
    links. ``pairs`` holds the id pairs within groups, stretch by stretch,
    ``times`` how often each occurs and ``n_pairs`` how many a stretch has.
    ``names`` writes each stretch's groups as text.
    """

    counts: np.ndarray
    pairs: np.ndarray
    times: np.ndarray
    n_pairs: np.ndarray
    names: list[bytes]


def _as_text(a: pd.DataFrame, b: pd.DataFrame, n: int) -> list[bytes]:
    """``a1,a2|b1;`` for each group, joined by document."""
    group = np.concatenate([a["group"], b["group"]])
    order = np.argsort(group, kind="stable")
    ids = np.concatenate([a["id"], b["id"]])[order]
    side = np.repeat([0, 1], [len(a), len(b)])[order]
    group = group[order]
    last = np.append((group[1:] != group[:-1]) | (side[1:] != side[:-1]), True)[: len(ids)]
    distinct, place = np.unique(ids * 4 + side * 2 + last, return_inverse=True)
    endings = (b",", b"|", b",", b";")
    written = np.array([b"%d%s" % (x >> 2, endings[x & 3]) for x in distinct.tolist()] + [None], object)
    words = written[place].tolist()
    sizes = np.bincount(a["document"], minlength=n) + np.bincount(b["document"], minlength=n)
    ends = np.cumsum(sizes).tolist()
    return [b"".join(words[i:j]) for i, j in zip([0, *ends], ends, strict=False)]


def align(stretches: Sequence[bytes], sides: tuple[Tokenizer, Tokenizer]) -> Aligned:
    """Align the tokens of each stretch; one that either side doesn't give back byte by byte has none."""
    n = len(stretches)
    encoded = [encode_stretches(side, stretches) for side in sides]
    whole = (encoded[0][1] > 0) & (encoded[1][1] > 0)
    starts = np.cumsum([0, *map(len, stretches)])
    tables = []
    for side, (ids, lengths) in zip(sides, encoded, strict=True):
        kept = np.repeat(whole, lengths)
        tables.append(token_table(side, ids[kept], np.where(whole, lengths, 0), starts))
    a, b = overlaps(*tables)
    n_groups = int(a["group"].iloc[-1]) + 1 if len(a) else 0
    document = np.zeros(n_groups, np.int64)
    document[a["group"]] = a["document"]

    def in_groups(table: pd.DataFrame) -> pd.DataFrame:
        keys, times = np.unique(table["group"].to_numpy() * _IDS + table["id"].to_numpy(), return_counts=True)
        return pd.DataFrame({"group": keys // _IDS, "id": keys % _IDS, "times": times})

    links = in_groups(a).merge(in_groups(b), on="group", suffixes=("_a", "_b"))
    links["document"] = document[links["group"]]
    links["times"] = links["times_a"] * links["times_b"]
    counts = [
        np.where(whole, encoded[0][1], 0),
        np.where(whole, encoded[1][1], 0),
        np.bincount(document, minlength=n),
        np.bincount(links["document"], links["times"], minlength=n).astype(np.int64),
    ]
    pairs = links["id_a"].to_numpy() * _IDS + links["id_b"].to_numpy()
    n_pairs = np.bincount(links["document"], minlength=n)
    return Aligned(np.stack(counts, axis=1), pairs, links["times"].to_numpy(), n_pairs, _as_text(a, b, n))


_LINK = pa.struct([("pair", pa.int64()), ("times", pa.int64())])


def stretches_of(text: bytes) -> list[bytes]:
    """A text behind a space, cut where both tokenizers always cut; a stretch's single space in front is left out.

    The first one keeps its space, and stretches behind a line feed keep that.
    """
    found: list[bytes] = []
    for line in _LINE_STARTS.split(text):
        words = _WORD_STARTS.split(line)
        words[0] = (b"\n" if found else b" ") + words[0]
        found += words
    return found


class TextAligner:
    """Aligns texts slice by slice and keeps what it has found for their stretches."""

    def __init__(self, sides: tuple[Tokenizer, Tokenizer]):
        self.sides = sides
        self.clear()

    def clear(self) -> None:
        self.number: dict[bytes, int] = {}
        self.known = align([], self.sides)

    def learn(self) -> None:
        """Align the stretches that were numbered since the last time."""
        new = list(self.number)[len(self.known.names) :]
        found = align([s if s[:1] in (b" ", b"\n") else b" " + s for s in new], self.sides)
        arrays = [np.concatenate(pair) for pair in zip(self.known[:-1], found[:-1], strict=True)]
        self.known = Aligned(*arrays, self.known.names + found.names)

    def align(self, texts: list[bytes]) -> list[pa.Array]:
        """For each text: the four counts, the digest of its groups, and its distinct links with how often each occurs."""
        if len(self.number) > _KEPT_STRETCHES:
            self.clear()
        number = self.number
        own = [[number.setdefault(s, len(number)) for s in stretches_of(t)] if t else [] for t in texts]
        self.learn()
        counts, pairs, times, n_pairs, names = self.known
        sizes = np.fromiter(map(len, own), np.int64, len(own))
        stretch = np.fromiter(chain.from_iterable(own), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        lost = np.zeros(len(texts), bool)
        lost[text[counts[stretch, 0] == 0]] = True
        stretch, text = stretch[~lost[text]], text[~lost[text]]
        digests = [
            hashlib.sha256(b"".join(map(names.__getitem__, x))[:-1]).hexdigest() if x and not gone else ""
            for x, gone in zip(own, lost.tolist(), strict=True)
        ]

        # Each text's distinct stretches, then the distinct pairs in those.
        keys, repeats = np.unique(text * len(names) + stretch, return_counts=True)
        text, stretch = np.divmod(keys, max(1, len(names)))
        totals = np.zeros((len(texts), 4), np.int64)
        np.add.at(totals, text, counts[stretch] * repeats[:, None])
        sizes = n_pairs[stretch]
        first = (np.cumsum(n_pairs) - n_pairs)[stretch]
        at = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        keys = np.repeat(text, sizes) * _IDS**2 + pairs[at]
        order = np.argsort(keys)
        keys, times = keys[order], (times[at] * np.repeat(repeats, sizes))[order]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.add.reduceat(times, first) if len(first) else times
        text, pair = np.divmod(keys[first], _IDS**2)
        linked = pa.StructArray.from_arrays([pa.array(pair), pa.array(times)], fields=list(_LINK))
        offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32))
        return [*(pa.array(c) for c in totals.T), pa.array(digests), pa.ListArray.from_arrays(offsets, linked)]


def aligned_documents(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """How both tokenizers' tokens fit together in each document.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups and
    of links, ``groups_sha256`` of the groups written as ``a1,a2|b1;a3|b2``,
    and ``links``: each distinct pair of ids that share a group, as
    ``pair`` = A's id * 2**20 + B's id, with how often it does. Null and empty texts, and texts
    that either side's tokens don't give back byte by byte, have no tokens:
    zeros, an empty string and no links. Repeated rows stay. Columns other than
    ``doc_id`` and ``text`` are left out.
    """
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]

    def compute(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TextAligner((byte_level(tokenizer_folder), pieces(tokenizer_folder)))
        for batch in batches:
            row = 0
            for texts in slices((t.as_py() for t in batch.column("text").cast(pa.large_binary())), _TEXT_BYTES):
                ids = batch.column("doc_id").slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([ids, *aligner.align(texts)], names=names)
                row += len(texts)

    schema = (
        "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "links array<struct<pair: long, times: long>>"
    )
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, schema)


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each linked id pair of the corpus: how many ``documents`` hold it, and whether no pair of its A id has more."""
    counts = aligned.select(F.explode("links.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    id_a = F.shiftright("pair", 20)
    highest = counts.groupBy(id_a.alias("id_a")).agg(F.max("documents").alias("highest"))
    best = (F.col("documents") == F.col("highest")).alias("best")
    return counts.join(highest, id_a == F.col("id_a")).select("pair", "documents", best)


def with_link_counts(docs: DataFrame, tokenizer_folder: str) -> DataFrame:
    """:func:`aligned_documents` with ``n_best`` and ``count_sum``.

    A link counts as many documents as hold its id pair anywhere. ``count_sum``
    adds that up over a document's links, and ``n_best`` is how many of them
    have the highest count of their A id.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "aligned")
    aligned_documents(docs, tokenizer_folder).withColumn("row", F.monotonically_increasing_id()).write.parquet(
        f"{path}/documents", compression="zstd"
    )
    aligned = spark.read.parquet(f"{path}/documents")
    link_counts(aligned).write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    parts = counts.count() // PAIRS_AT_ONCE + 1
    links = aligned.select("row", F.inline("links"))
    sums = None
    for part in range(parts):
        some = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part)
        found = links.join(F.broadcast(some), "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
        sums = found if sums is None else sums.unionByName(found)
    sums = sums.groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return aligned.join(sums, "row", "left").select(*[c for c in aligned.columns if c != "row"], *filled)


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public vocabularies fit together in every document."""
    found = with_link_counts(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
