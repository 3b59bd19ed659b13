"""Small tables of invented text, made for these tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def invented(rnd: random.Random, words: int, variety: int = 5000) -> str:
    return "".join(f"w{rnd.randrange(variety):x}{rnd.choice(['', ',', '.', 'É'])}{rnd.choice([' ', ' ', ' ', chr(10), '  ', chr(9)])}"
                   for _ in range(words))


def odd_texts() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, repeated lines and unusual characters."""
    rnd = random.Random(7)
    passages = [invented(rnd, n) for n in (49, 50, 51, 75, 130, 400)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "one", 4: "one two", 5: "ONE Two", 6: "a b \x1c  c", 7: "\x00 x\x0b y"}
    for i in range(8, 90):
        parts = [invented(rnd, rnd.choice([3, 30, 60]), rnd.choice([3, 40, 5000])) for _ in range(rnd.randint(1, 3))]
        parts.insert(rnd.randint(0, len(parts)), rnd.choice(passages))
        if i % 9 == 0:
            parts.append(rnd.choice(passages)[rnd.randrange(100) :])
        texts[i] = "\n".join(parts)
    for i in range(90, 130):
        words = texts[8 + i % 5].split(" ")
        words[rnd.randrange(len(words))] = rnd.choice(["changed", "Words"])
        texts[i] = " ".join(words)
    texts[130] = invented(rnd, 60_000)
    texts[131] = texts[130][5000:90_000]
    texts[132] = "same " * 3000
    texts[133] = "same " * 2000
    return texts


@pytest.fixture(scope="session")
def texts():
    return odd_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The odd texts, with other columns whose names operators use themselves."""
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "web"][i % 2], len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "'x' AS fingerprint", "1 AS n_words", "2 AS part", "'y' AS ranges", "3 AS kept", "4 AS benchmark_hits", "5 AS length"
    ).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
