import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from storeledger.llm import token_alignment
from storeledger.llm.token_alignment import with_link_counts
from tests.llm.conftest import odd_rows, passage

FOLDER = os.environ.get("TOKENIZER_DIR")


@pytest.fixture(scope="module")
def encoders():
    if not FOLDER:
        pytest.fail("TOKENIZER_DIR must name the folder holding the vocabularies")
    a = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    return a, b


def byte_alphabet():
    """The byte behind each character in which the byte-level vocabulary writes its entries."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def token_by_token(text, encoders):
    """Groups of (A ids, B ids) from whole texts, by walking over both sides' ends."""
    if not text:
        return []
    a, b = encoders
    bytes_of = byte_alphabet()
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    parts_a = [bytes(bytes_of[c] for c in a.id_to_token(i)) for i in ids_a]
    names = [b.id_to_piece(i) for i in ids_b]
    parts_b = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(ids_b, names)]
    if not b"".join(parts_a) == b"".join(parts_b) == (" " + text).encode():
        return []
    groups, x, y = [([], [])], 0, 0
    end_a = end_b = 0
    while x < len(ids_a) or y < len(ids_b):
        if end_a == end_b and groups[-1][0]:
            groups.append(([], []))
        if end_a <= end_b:
            end_a += len(parts_a[x])
            groups[-1][0].append(ids_a[x])
            x += 1
        else:
            end_b += len(parts_b[y])
            groups[-1][1].append(ids_b[y])
            y += 1
    return groups


def by_brute_force(rows, encoders):
    found = [(i, token_by_token(t, encoders)) for i, t in rows]
    links = [Counter((a, b) for x, y in groups for a in x for b in y) for _, groups in found]
    documents = Counter(pair for held in links for pair in held)
    highest = defaultdict(int)
    for (a, _), n in documents.items():
        highest[a] = max(highest[a], n)
    out = []
    for (i, groups), held in zip(found, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        out.append(
            (
                i,
                sum(len(a) for a, _ in groups),
                sum(len(b) for _, b in groups),
                len(groups),
                held.total(),
                sum(n for p, n in held.items() if documents[p] == highest[p[0]]),
                sum(n * documents[p] for p, n in held.items()),
                hashlib.sha256(text.encode()).hexdigest() if text else "",
            )
        )
    return sorted(out, key=str)


def found(docs):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    return sorted((tuple(r) for r in with_link_counts(docs, FOLDER).select(columns).collect()), key=str)


#: Made-up texts with white space, marks and scripts that tokenizers treat in their own ways.
STRANGE = [
    " leading", "trailing ", "  two  spaces   three ", "line\nbreak\n\nand  \n more\n", "tab\tand\r\nreturn", "\n", " ",
    "no-break space   x   y 　 z   a", "piece ▁mark", "a <|endoftext|> b </s><s><unk><0x41>",
    "été à « oui » c'est l'été", "Привет, мир", "漢字 かな", "\U0001f600 \U0001f600‍ x",
    "é combined", "\x00 zero\x00", "==== ====== " * 9 + "=" * 999, "don't we'll I'M", "1234567 12 3.14",
    "\t" * 60000 + " x", "ab" * 40000, "x" + " " * 60001, "▁", "' s 's",
]


def test_strange_texts_equal_token_by_token(spark, encoders):
    rows = list(enumerate(STRANGE))
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(1)) == by_brute_force(rows, encoders)


def test_odd_rows_and_counts_in_parts(spark, encoders, odd_documents, no_documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "PAIRS_AT_ONCE", 400)
    assert found(odd_documents) == by_brute_force([(r[0], r[1]) for r in odd_rows()], encoders)
    assert found(no_documents) == []


def test_given_documents(spark, encoders, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    assert found(docs) == by_brute_force([(r.doc_id, r.text) for r in docs.collect()], encoders)


def test_overlaps_are_tokens_that_share_bytes():
    sides = token_alignment.byte_level(FOLDER), token_alignment.pieces(FOLDER)
    text = [b" " + passage(4, 30).encode()]
    tables = []
    for side in sides:
        ids, lengths = token_alignment.encode_stretches(side, text)
        tables.append(token_alignment.token_table(side, ids, lengths, np.zeros(1, int)))
    a, b = token_alignment.overlaps(*tables)
    pairs = {(r.start, r.other_start) for r in a.itertuples()} | {(r.other_start, r.start) for r in b.itertuples()}
    ends = [dict(zip(t["start"], t["start"] + s.sizes[t["id"]], strict=True)) for t, s in zip(tables, sides, strict=True)]
    assert pairs == {(x, y) for x, i in ends[0].items() for y, j in ends[1].items() if x < j and y < i}
