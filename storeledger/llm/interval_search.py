"""Exact BM25 ranking of all documents for a set of questions.

Each task turns its documents into posting lists with whole-number scores, made
from statistics of all documents, and keeps a sparse table for range maxima over
them. A question's search starts from the interval of all documents in a batch.
The range maxima of its terms, summed, bound every score inside an interval. The
intervals with the highest bounds are split first, each at the document where a
single term scores most; that document is scored in full, and an interval is left
unopened once its bound is below the question's lowest kept score. The best
documents of all tasks, ranked together, are the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeledger.session import scratch_path
from storeledger.sources.tables import read_table

#: Questions are answered in blocks whose texts have about this many bytes together, so that one fits the driver and each task.
QUESTION_BYTES = 8 << 20
#: Intervals opened at once. The choice changes the work, never the result.
_OPENED = 128

#: A-Z become lower case; ASCII characters other than letters and digits part terms.
_TERM_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def terms_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(_TERM_BYTES).split()


def term_weight(n_docs: int, n_holding: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n_holding + 1)))


def term_scores(weight: np.ndarray, count: np.ndarray, length: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """What terms add to a document's score, in whole numbers: frequency saturates, and long documents count less."""
    held_back = 50 + 50 * length * n_docs // n_terms
    return weight * (1_000_000_000 * count // (1000 * count + 20 * held_back))


class PostingLists:
    """The postings of a batch, sorted by term and document, with a sparse table for range maxima over all lists."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, score: np.ndarray, n_docs: int):
        self.n_docs = n_docs
        keys = term * n_docs + doc
        order = np.argsort(keys, kind="stable")
        self.keys, self.doc, self.score = keys[order], doc[order], score[order]
        size = len(keys)
        longest = int(np.unique(term, return_counts=True)[1].max()) if size else 1
        levels = [np.arange(size, dtype=np.int32)]
        for level in range(1, longest.bit_length()):
            below, step = levels[-1], 1 << level - 1
            left, right = below[: size - 2 * step + 1], below[step:][: size - 2 * step + 1]
            best = np.where(self.score[left] >= self.score[right], left, right)
            levels.append(np.concatenate([best, np.zeros(size - len(best), np.int32)]))
        self.table = np.stack(levels)

    def find(self, term: np.ndarray, doc: np.ndarray) -> np.ndarray:
        """The first posting of each term at or behind each document; one row for each document."""
        return np.searchsorted(self.keys, term * self.n_docs + doc[:, None])

    def best(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest score in each range of postings and where it is; 0 in an empty range."""
        size = high - low
        some = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        low = np.where(some, low, 0)
        left, right = self.table[level, low], self.table[level, np.where(some, high - (1 << level), 0)]
        at = np.where(self.score[left] >= self.score[right], left, right)
        return np.where(some, self.score[at], 0), at


class Best:
    """The ``k`` best documents so far of one question; of equal scores, those with the smaller identifier."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        first = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[first], scores[first]

    def may_take(self, bound: np.ndarray, lowest_id: np.ndarray) -> np.ndarray:
        """Whether documents with these scores at most and these identifiers at least can be among the best."""
        if len(self.ids) < self.k:
            return bound > 0
        return (bound > self.scores[-1]) | (bound == self.scores[-1]) & (lowest_id < self.ids[-1])


def search_batch(lists: PostingLists, ids: np.ndarray, terms: np.ndarray, best: Best) -> None:
    """Add to ``best`` what the batch has for a question of distinct ``terms``; ``ids`` are sorted."""
    ends = np.array([0, lists.n_docs])
    low, high = lists.find(terms, ends)[:, None]
    held = (low < high)[0]
    terms, low, high = terms[held], low[:, held], high[:, held]
    if not len(terms):
        return
    start = ends[:1]
    top, at = lists.best(low, high)
    bound = top.sum(axis=1)
    while True:
        open_ = best.may_take(bound, ids[start])
        start, low, high, top, at, bound = (x[open_] for x in (start, low, high, top, at, bound))
        if not len(start):
            return
        first = np.zeros(len(start), bool)
        first[np.argpartition(-bound, _OPENED)[:_OPENED] if len(start) > _OPENED else slice(None)] = True
        doc = lists.doc[at[first, top[first].argmax(axis=1)]]
        cut = lists.find(terms, doc)
        inside = cut < high[first]
        hit = inside & (lists.doc[np.where(inside, cut, 0)] == doc[:, None])
        best.add(ids[doc], np.where(hit, lists.score[np.where(hit, cut, 0)], 0).sum(axis=1))
        halves_low = np.concatenate([low[first], cut + hit])
        halves_high = np.concatenate([cut, high[first]])
        halves_start = np.concatenate([start[first], np.minimum(doc + 1, lists.n_docs - 1)])
        halves_top, halves_at = lists.best(halves_low, halves_high)
        new = (halves_start, halves_low, halves_high, halves_top, halves_at, halves_top.sum(axis=1))
        old = (start, low, high, top, at, bound)
        start, low, high, top, at, bound = (np.concatenate([x[~first], y]) for x, y in zip(old, new, strict=True))


def _counted(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document with terms: their number, and how often it has each term of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            lengths, terms, counts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = terms_of(text.as_py())
                known = np.fromiter((t for t in map(number, words) if t is not None), np.int32)
                found, times = np.unique(known, return_counts=True)
                lengths.append(len(words))
                terms.append(found)
                counts.append(times.astype(np.int32))
            ends = np.cumsum([0, *map(len, terms)]).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, np.concatenate(x or [np.zeros(0, np.int32)])) for x in (terms, counts)]
            arrays = [batch.column("doc_id"), pa.array(lengths, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n", "terms", "counts"])

    found = docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>")
    return found.where(F.col("n") > 0)


def _answers(docs: DataFrame, questions: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): for each question the best documents of each task."""
    spark = docs.sparkSession
    asked = questions.toArrow()
    vocabulary: dict[bytes, int] = {}
    numbers: dict[int, set[int]] = {}
    for item, text in zip(asked["item_id"].to_pylist(), asked["text"].cast(pa.large_binary()).to_pylist(), strict=True):
        numbers.setdefault(item, set()).update(vocabulary.setdefault(t, len(vocabulary)) for t in terms_of(text))
    items = [(item, np.array(sorted(terms), np.int64)) for item, terms in numbers.items()]
    path = scratch_path(spark, "counted-terms")
    _counted(docs, vocabulary).write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # At most one row for each term of the block's questions.
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    weights[holding["term"].to_numpy()] = [term_weight(n_docs, n) for n in holding["count"].to_pylist()]
    shared = spark.sparkContext.broadcast((items, weights))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        found = [Best(k) for _ in items]
        for batch in batches:
            batch = batch.sort_by("doc_id")
            held, counts = batch.column("terms"), batch.column("counts")
            sizes = np.diff(held.offsets.to_numpy())
            doc = np.repeat(np.arange(batch.num_rows), sizes)
            term = held.flatten().to_numpy().astype(np.int64)
            count, length = counts.flatten().to_numpy().astype(np.int64), batch.column("n").to_numpy()[doc]
            score = term_scores(weights[term], count, length, n_docs, n_terms)
            some = score > 0
            lists = PostingLists(doc[some], term[some], score[some], batch.num_rows)
            ids = batch.column("doc_id").to_numpy()
            for (_, terms), best in zip(items, found, strict=True):
                search_batch(lists, ids, terms, best)
        for (item, _), best in zip(items, found, strict=True):
            if len(best.ids):
                columns = [pa.array([item] * len(best.ids), pa.int64()), pa.array(best.ids), pa.array(best.scores)]
                yield pa.RecordBatch.from_arrays(columns, names=["item_id", "doc_id", "score"])

    asked_for = counted.where(F.size("terms") > 0).where(F.col("doc_id").isNotNull())
    return asked_for.mapInArrow(search, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, questions: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` best documents (item_id, rank, doc_id, score) for each question (item_id, text).

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case; a question's terms count once each. Only documents that share a
    term of some weight with the question have a rank. Equal scores rank by
    ``doc_id``. Null and empty texts hold no terms. Rows of ``questions`` with
    one identifier are one question with the terms of all. Documents and questions
    without an identifier aren't ranked but count in the statistics; a repeated
    row is another document. Other columns are left out.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    questions = questions.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null")
    size = questions.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUESTION_BYTES + 1
    path = scratch_path(spark, "best-documents")
    for block in range(blocks):
        some = questions.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        _answers(docs, some, k).write.mode("append").parquet(path)
    best = spark.read.parquet(path)
    order = [F.desc("score"), "doc_id"]
    # Tasks hand over k rows for each question; ranking them in parts first keeps a question's last sort small.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    within = F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))
    best = best.withColumn("rank", within).where(F.col("rank") <= k)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order)))
    return best.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def rank_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item, to find out where its text may come from."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
