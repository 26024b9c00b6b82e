import math
import re
from collections import Counter

import pytest

from storeledger.llm import interval_search
from storeledger.llm.interval_search import rank_documents
from tests.llm.conftest import odd_rows

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def by_brute_force(docs, questions, k):
    """Every document scored for every question."""
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in questions:
        scored = []
        for doc_id, c in counts:
            m = 100 - 50 + (50 * c.total() * n_docs) // n_terms
            score = 0
            for t in set(terms(text)) & c.keys():
                w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                score += w * ((1000000000 * c[t]) // (1000 * c[t] + 20 * m))
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        rows += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


def ranked(docs, questions, k):
    return sorted(tuple(r) for r in rank_documents(docs, questions, k).collect())


@pytest.mark.parametrize(("opened", "question_bytes"), [(128, 8 << 20), (1, 8 << 20), (5, 300)])
def test_equals_brute_force(spark, monkeypatch, opened, question_bytes):
    monkeypatch.setattr(interval_search, "_OPENED", opened)
    monkeypatch.setattr(interval_search, "QUESTION_BYTES", question_bytes)

    def text(i):
        i -= i % 6 == 5  # every sixth repeats the one before
        return ", ".join(f"W{(i * 31 + j * j * 17) % (5 + j * 3)}" for j in range(2 + i * 13 % 70))

    rows = [(i * 7 % 601, text(i)) for i in range(601)]
    asked = [(i, text(3 * i + 1) + " unheard-of") for i in range(8)] + [(50, ""), (51, None), (52, "nowhere")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert ranked(docs, spark.createDataFrame(asked, "item_id long, text string"), 20) == by_brute_force(rows, asked, 20)


def test_odd_documents_and_questions(spark, odd_documents, no_documents):
    rows = [(r[0], r[1]) for r in odd_rows()]
    asked = [(i, t) for i, (_, t) in enumerate(rows)]
    questions = spark.createDataFrame([(i, t, 1, "x") for i, t in asked], "item_id long, text string, doc_id int, rank string")
    assert ranked(odd_documents, questions, 4) == by_brute_force(rows, asked, 4)
    assert ranked(no_documents, questions, 4) == []
    assert ranked(odd_documents, questions.limit(0), 4) == []


def test_rows_with_one_identifier_are_one_question(spark):
    docs = spark.createDataFrame([(1, "red fox"), (2, "blue fox"), (3, "green")], "doc_id long, text string")
    parts = spark.createDataFrame([(7, "red"), (7, "blue"), (7, "red")], "item_id long, text string")
    assert ranked(docs, parts, 9) == by_brute_force([(1, "red fox"), (2, "blue fox"), (3, "green")], [(7, "red blue")], 9)


def test_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    questions = spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")
    pairs = [(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in questions.collect()]
    assert ranked(docs, questions, 50) == by_brute_force(*pairs, 50)
