import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, N_WORDS int, draw string"


def passage(seed: int, n: int) -> str:
    """Made-up words that don't recur for other seeds."""
    return " ".join(f"w{seed}x{i * 7919 % 1009}" for i in range(n))


def odd_rows() -> list[tuple]:
    """Made-up documents: nulls, empty and long texts, repeated rows, copies, and columns that operators also use."""
    base = passage(1, 120)
    near = base.replace("w1x0 ", "changed ", 1)
    texts = [
        (0, None),
        (1, ""),
        (2, " \n\t "),
        (3, base),
        (4, base),
        (5, near),
        (6, f"{passage(2, 60)} {passage(3, 50)}"),
        (7, f"{passage(3, 50)} {passage(4, 70)}"),
        (8, "one word here é ü 漢字"),
        (9, passage(5, 9000)),
        (10, "again " * 200),
        (None, passage(6, 80)),
        (11, passage(7, 80)),
        (11, passage(7, 80)),
    ]
    groups = [("en", "a"), ("en", None), (None, "b"), ("de", "a")]
    return [(i, t, *groups[k % 4], len(t or ""), 7, "x") for k, (i, t) in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(odd_rows(), DOCUMENTS).repartition(3).checkpoint()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
