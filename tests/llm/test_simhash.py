import itertools
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from storeledger.llm.simhash import close_pairs, fingerprint, fingerprints, simhash_groups
from tests.llm.conftest import odd_rows, passage


def by_counting_bits(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(bits: list[tuple[int | None, int]]) -> list:
    """Groups by comparing all pairs, again and again until nothing changes."""
    group = [float("inf") if i is None else i for i, _ in bits]
    changed = True
    while changed:
        changed = False
        for (x, (_, a)), (y, (_, b)) in itertools.permutations(enumerate(bits), 2):
            if (a ^ b).bit_count() <= 2 and group[y] < group[x]:
                group[x], changed = group[y], True
    return [None if g == float("inf") else g for g in group]


@pytest.mark.parametrize(
    "text",
    [None, "", " \t\n", "One", "one  TWO", "\vA b\fc\r\n", "É é x   y z ÄB", passage(3, 400), "same " * 50],
)
def test_fingerprints_equal_counted_bits(text):
    assert fingerprint(None if text is None else text.encode()) == by_counting_bits(text)


def test_long_text_is_counted_in_parts(monkeypatch):
    whole = fingerprint(passage(8, 500).encode())
    monkeypatch.setattr("storeledger.llm.simhash._SHINGLES_AT_ONCE", 7)
    assert fingerprint(passage(8, 500).encode()) == whole


def test_hash_is_the_one_of_spark(spark):
    row = spark.sql("select xxhash64('a b c') as h").first()
    assert row.h % (1 << 64) == xxhash.xxh64_intdigest(b"a b c", 42) == fingerprint(b"A b\nc")


@pytest.mark.parametrize("crowded", [1000, 3])
def test_every_close_pair_is_found(spark, crowded):
    centre = 0x0123456789ABCDEF
    masks = [0, 1, 1 << 63, 3, 1 << 31 | 1 << 32, 5 << 40, 7, 7 << 32, 1 << 15 | 1 << 16, 1 << 47 | 1 << 48, 0xF0F, 1 << 33]
    values = sorted({centre ^ a ^ b for a in masks for b in masks} | {0, 1 << 63, (1 << 64) - 1})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    found = close_pairs(spark.createDataFrame([(v,) for v in signed], "bits long"), crowded).distinct().collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert {tuple(r) for r in found} == expected


def test_groups_of_odd_rows(spark, odd_documents):
    rows = [(r[0], by_counting_bits(r[1])) for r in odd_rows()]
    expected = sorted(((i, b, g) for (i, b), g in zip(rows, smallest_reachable(rows), strict=True)), key=str)
    found = [(r.doc_id, r.bits % (1 << 64), r.component_id) for r in simhash_groups(odd_documents).collect()]
    assert sorted(found, key=str) == expected


def test_near_copies_share_a_group_across_the_given_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r.doc_id, by_counting_bits(r.text)) for r in docs.collect()]
    expected = dict(zip([i for i, _ in rows], smallest_reachable(rows), strict=True))
    assert {r.doc_id: r.component_id for r in simhash_groups(docs).collect()} == expected


def test_no_documents(no_documents):
    assert fingerprints(no_documents).count() == 0
    assert simhash_groups(no_documents).select(F.col("component_id")).collect() == []
