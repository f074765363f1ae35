"""Small document tables that the tests of the corpus operators share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, row string"


def words(n: int, seed: int) -> str:
    """Made-up prose: ``n`` words of random syllables."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ru", "te", "sa", "no"]) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with nulls, repeats, reused ids, a very long text and columns named as the
    operators name their own."""
    long_text, shared = words(60_000, 1), words(40, 2)
    texts = [
        (1, "same text"), (2, "same text"), (2, "same text"), (3, None), (4, ""), (5, " \t\n"), (6, long_text),
        (7, long_text), (8, "\n".join([shared, words(30, 3)])), (9, shared.upper()), (9, "another text under one id"),
        (None, "text without an id"), (None, "same text"), (10, "..."), (11, "é ß 漢字"), (12, "x" * 300_000),
    ]
    rows = [(i, t, None if n % 5 == 0 else "en", None if n % 3 == 0 else f"s{n % 4}", None, "d", None) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
