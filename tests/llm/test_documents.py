import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeledger.llm import near_duplicates, packing, personal_data, quality, sharding
from storeledger.llm.mixing import mix_sources
from tests.llm.conftest import odd_rows


def test_packing_keeps_every_token_and_fills_without_gaps(spark, odd_documents):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.place_pieces(packing.tokenised_pieces(odd_documents, folder)).collect()
    expected = sorted(str([*exact.encode(t or "", add_special_tokens=False).ids, 0]) for _, t, *_ in odd_rows())
    texts, ids = {}, {}
    for p in sorted(pieces, key=lambda p: (str(p.doc_id), p.piece)):
        if p.doc_id != 11:  # that row comes twice
            ids.setdefault(p.doc_id, []).extend(np.frombuffer(p.ids, "<u4").tolist())
        texts.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert {str(x) for x in ids.values()} <= set(expected)
    assert len(ids) == len({i for i, *_ in odd_rows()}) - 1
    for places in texts.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


def test_packed_documents_hold_their_token_ids(spark, odd_documents):
    folder = os.environ["TOKENIZER_DIR"]
    packed = packing.packed_documents(odd_documents, folder).collect()
    pieces = packing.tokenised_pieces(odd_documents, folder).collect()
    assert sorted(str((p.doc_id, p.piece, bytes(p.ids))) for p in packed) == sorted(
        str((p.doc_id, p.piece, bytes(p.ids))) for p in pieces
    )
    sequences = {}
    for p in packed:
        sequence = sequences.setdefault(p.sequence_id, {})
        sequence.update(zip(range(p.offset, p.offset + p.length), np.frombuffer(p.ids, "<u4"), strict=True))
    assert sum(map(len, sequences.values())) == sum(p.length for p in pieces)


@pytest.mark.parametrize("seed", range(5))
def test_plan_equals_best_fit_one_document_at_a_time(seed):
    rng = random.Random(seed)
    capacity = 40
    counts = {length: rng.randint(1, 9) for length in rng.sample(range(1, capacity + 1), 15)}
    plan = packing.best_fit_plan(counts, capacity)
    used = max(sequence + (last - first) // each + 1 for _, first, last, each, sequence, _ in plan)
    rooms = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(capacity - length)
    assert used == len(rooms)


def test_shards_are_even_and_slots_gapless(spark, odd_documents):
    rows = sharding.shard_documents(odd_documents, shards=3).collect()
    assert len(rows) == len(odd_rows())
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_hot_group_of_copies_is_divided(spark):
    rows = [(i, "the same text" if i % 3 == 0 else f"text {i}") for i in range(3000)]
    shards = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), shards=4)
    sizes = [r[1] for r in shards.groupBy("shard").sum("size").collect()]
    assert max(sizes) < 1.03 * min(sizes)


def test_repeated_rows_are_divided(spark):
    same = spark.createDataFrame([(7, "one text")] * 1500 + [(None, "one text")] * 1500, "doc_id long, text string")
    counts = [r["count"] for r in sharding.shard_documents(same, shards=4).groupBy("shard").count().collect()]
    assert len(counts) == 4 and max(counts) < 1.05 * min(counts)


@pytest.mark.parametrize("text", [b"x " + b"\t" * 1_200_000, b"\n" * 1_200_000 + b" y", b" " * 60_000 + b"<|endoftext|>"])
def test_very_long_white_space_is_encoded(text):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ids = packing.StretchEncoder(folder).encode_texts([b"before", text, b"after it"])
    assert ids[1].tolist() == exact.encode(text.decode(), add_special_tokens=False).ids


@pytest.mark.parametrize(
    "stage", [quality.keep_good_documents, near_duplicates.keep_one_of_each, personal_data.without_personal_data, mix_sources]
)
def test_names_of_other_columns_dont_matter(spark, stage):
    # Made-up address; the other columns have names that the operators use themselves.
    text = " ".join(f"word{i}" for i in range(60)) + " jo@mail.example.com"
    names = ["before", "h", "best_id", "b", "t", "order", "row", "document", "spans", "limits", "tokens", "mix_source", "text_hash"]
    names += ["text_counts", "component", "draw", "n", "best_hash", "limit_lang", "base", "terms", "value", "Mix_Block", "block_source"]
    plain = spark.createDataFrame([(1, text, "en", "a"), (2, text + " x", "en", "b")], "doc_id long, text string, lang string, source string")
    docs = plain.select("*", *[F.lit(i).alias(n) for i, n in enumerate(names)])
    found = stage(docs)
    assert found.columns[: len(docs.columns)] == docs.columns
    assert found.select(names).distinct().collect() == [tuple(range(len(names)))]
    expected = stage(plain).select(plain.columns).collect()
    assert sorted(found.select(plain.columns).collect()) == sorted(expected) != []


def test_mixing_keeps_all_and_repeats_small_sources(spark):
    rows = [(i, "some words here", "big" if i % 5 else "small") for i in range(1000)] + [(None, None, "big")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_sources(docs, max_repeats=2.0).collect()
    count = {s: sum(r.source == s for r in drawn) for s in ("big", "small")}
    assert count["big"] == 801
    assert 395 <= count["small"] <= 400
    assert len({r.doc_id for r in drawn}) == 1001


def test_quality_counts_and_verdicts(spark, odd_documents):
    rows = {r.doc_id: r for r in quality.document_quality(odd_documents).collect()}
    assert (rows[0].n_words, rows[0].kept) == (0, False)
    assert rows[10].n_repeat_words == 200 and rows[10].base_failed
    assert rows[9].base_failed  # its made-up words run in a circle
    assert rows[3].kept and not rows[3].base_failed
    kept = quality.keep_good_documents(odd_documents)
    assert kept.columns == odd_documents.columns
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7, None, 11}


def test_personal_data_and_disclosing_terms(spark):
    # Names, addresses and numbers are made up for the test.
    rows = [(i, f"text {'abcdefgh'[i]}{'zyxwvuts'[i]}q about Quillfeather jo@mail.example.com today") for i in range(4)]
    rows += [(i, "nothing about anyone today") for i in range(10, 40)]
    rows += [(50, "card 4111 1111 1111 1111 ip 10.0.0.300 é 10.0.0.1 call +1 (555) 010-9999."), (51, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert "Quillfeather" not in clean[0] and "<email> today" in clean[0] and " about " in clean[0]
    assert clean[50] == "card <card> ip 10.0.0.300 é <ip> call <phone>."
    assert clean[51] is None and clean[None] == "" and clean[10] == rows[4][1]


def test_disclosing_terms_go_from_whole_texts_and_from_all_texts(spark):
    # The name and the address are made up for the test.
    far = "nothing about anyone today " * 10
    rows = [(i, f"Quillfeather {'abcd'[i]}{'zyxw'[i]}q {far}jo@mail.example.com {far}quillfeather") for i in range(4)]
    rows += [(i, far) for i in range(10, 60)] + [(70, "today Quillfeather's")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in personal_data.without_personal_data(docs).collect()}
    assert clean[0] == f"<term> azq {far}<email> {far}<term>"
    assert clean[70] == "today <term>'s"
    assert clean[10] == far


def test_empty_table(spark, no_documents):
    assert packing.packed_documents(no_documents, os.environ["TOKENIZER_DIR"]).collect() == []
    assert sharding.shard_documents(no_documents).collect() == []
    assert mix_sources(no_documents).collect() == []
    assert quality.keep_good_documents(no_documents).collect() == []
    assert personal_data.without_personal_data(no_documents).collect() == []


def test_groups_with_other_habits_have_other_limits(spark):
    # Made-up texts: one source writes a "$" in a third of its words, the other hardly ever.
    def text(seed: int, dollars: int) -> str:
        return " ".join(f"{'$' if i < dollars else ''}w{seed}x{i}" for i in range(90))

    rows = [(i, text(i, 20 + i % 20), "en", "prices") for i in range(300)] + [(i + 300, text(i, 0), "en", "prose") for i in range(300)]
    rows += [(600, text(600, 40), "en", "prices"), (601, text(601, 40), "en", "prose"), (602, text(602, 40), "en", "new")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {r.doc_id for r in quality.document_quality(docs).where("NOT kept").collect()}
    assert rejected == {601}
