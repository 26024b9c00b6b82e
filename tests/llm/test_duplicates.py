from collections import Counter

from storeledger.llm.near_duplicates import keep_one_of_each, near_duplicate_groups
from storeledger.llm.repeated_passages import without_repeats
from tests.llm.conftest import odd_rows, passage


def _expected_repeats(rows, size=35):
    words = [(i, (text or "").encode().split()) for i, text, *_ in rows]
    seen = Counter(tuple(w[k : k + size]) for _, w in words for k in range(len(w) - size + 1))
    out = []
    for i, w in words:
        cut = {j for k in range(len(w) - size + 1) if seen[tuple(w[k : k + size])] > 1 for j in range(k, k + size)}
        out.append((i, len(w), len(cut), b" ".join(x for j, x in enumerate(w) if j not in cut).decode()))
    return sorted(out, key=str)


def test_repeated_passages_match_brute_force(spark, odd_documents):
    found = [tuple(r) for r in without_repeats(odd_documents).collect()]
    assert sorted(found, key=str) == _expected_repeats(odd_rows())


def test_windows_across_factors_are_found(spark):
    # b and c share a passage with each other that begins in what both share with a.
    a, b = passage(1, 60), passage(2, 60)
    rows = [(1, a), (2, " ".join(a.split()[:20]) + " " + b), (3, " ".join(a.split()[:20]) + " " + b[:200])]
    found = [tuple(r) for r in without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(found, key=str) == _expected_repeats(rows)


def test_near_duplicates_are_grouped_and_one_stays(spark, odd_documents):
    kept = keep_one_of_each(odd_documents)
    assert kept.columns == odd_documents.columns
    ids = sorted((r.doc_id for r in kept.collect()), key=str)
    # 4 copies 3, and 5 is nearly equal; of the repeated row 11, one stays; texts without words all stay.
    assert ids == sorted([0, 1, 2, 3, 6, 7, 8, 9, 10, None, 11], key=str)


def test_chain_of_near_copies_is_one_group(spark):
    words = passage(9, 200).split()
    rows = []
    for i in range(12):
        changed = [f"new{k}" if k < 6 * i else w for k, w in enumerate(words)]
        rows.append((100 - i, " ".join(changed)))
    groups = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=3, percent=85).collect()
    assert len({g.component for g in groups}) == 1


def test_no_documents_give_no_rows(no_documents):
    assert without_repeats(no_documents).collect() == []
    assert keep_one_of_each(no_documents).collect() == []
