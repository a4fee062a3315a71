from __future__ import annotations

import os
import random

import pytest

ODD_TEXTS = [
    None, "", " ", "\n", "\n\n \t", "a", "One two", "ONE TWO", "one  two ", "é É ß 中文 😀", "it's 'tis we'll DON'T",
    "<|endoftext|> mid<|endoftext|>", "x" * 20_000, "word " * 6_000, "aaaa aaaa aaaa", "tab\tand\x0bfeed\x0c\r\nend",
]


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: odd ones, copies, near copies that chain, and lines that many share."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(900)]
    found = list(ODD_TEXTS)
    base = rng.choices(words, k=130)
    for _ in range(60):
        found.append(" ".join(rng.choices(words, k=rng.randint(1, 200))))
    for i in range(40):
        near = list(base)
        for _ in range(rng.randint(0, 5)):
            near[rng.randrange(len(near))] = rng.choice(words)
        found.append(" ".join(near) if i % 2 else " ".join(near).upper())
    shared = "A menu line that many of the pages share"
    for i in range(12):
        found.append(f"own line number {i} of this page\n {shared} \nshort\n{shared.upper()}\nend {i}")
    found += found[20:26] * 3
    return dict(enumerate(found))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents, with columns whose names the operators use themselves."""
    rows = [(k, v, "x", k, "y") for k, v in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, name string, block long, component string").repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


def lower(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
