"""Documents made up for the tests: copies, near copies, repeated passages and
odd rows, with extra columns whose names the operators use themselves."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, name string, row long, kept boolean, spans string"


def invented(rng: random.Random, n: int) -> str:
    """Words without meaning, made up for the tests."""
    sounds = ["the", "ba", "ro", "in", "é", "ing", "st", "ou", "Ka", "ti"]
    words = ["".join(rng.choices(sounds, k=rng.randint(1, 4))) for _ in range(n)]
    return "".join(w + rng.choice([" ", " ", " ", ", ", ".\n"]) for w in words).strip()


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    rng = random.Random(7)
    plain = [invented(rng, rng.randint(1, 400)) for _ in range(60)]
    passage = invented(rng, 60)
    return [
        *plain, *plain[:8], plain[3].replace(" ", "  "), plain[4] + "\n", plain[5].upper(), plain[9] + " end",
        *(p + " " + passage + " " + p[:40] for p in plain[20:26]), invented(rng, 9000), "x" * 40_000, "ab " * 3000, "7" * 5000,
        None, None, "", "  ", "\n\t", "a", "it's", "don't  stop\n\n now ", "<|endoftext|> a<|endoftext|>b", "日本語 текст ΣΑΣ İ 👩‍👩‍👧 é́",
        "a\x85b\xa0 c\x1c d", "a b c a b c a b c", "\x00 zero",
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i * 3 % 211, t, ("en", "de", None)[i % 3], "src", len(t or ""), "n", 1, True, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="session")
def odd(spark, texts):
    """Rows that break the table's promises: no doc_id, repeated rows, one
    doc_id with several texts."""
    rows = [(None, texts[0]), (None, None), (1, texts[1]), (1, texts[1]), (1, texts[2]), (2, texts[1]), (3, None)]
    return spark.createDataFrame([(i, t, None, None, None, None, None, None, None) for i, t in rows], COLUMNS)


@pytest.fixture(scope="session")
def none(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def vocabulary():
    from bracketeer.llm.chunks import vocabulary_path

    return vocabulary_path
