"""Small made-up documents with the odd cases every text operator must handle."""

import random

SCHEMA = "doc_id long, text string, score int, spans string, pieces string"


def words(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 6))) for _ in range(n))


PASSAGE = words(50, 1)
TEXTS = [
    (1, words(80, 2)),
    (2, f"{words(30, 3)} {PASSAGE} {words(20, 4)}"),
    (3, f"{words(10, 5)}\n{PASSAGE}\t{words(9, 6)}"),
    (4, words(80, 2)),  # a copy under another id
    (4, words(80, 2)),  # a repeated row
    (4, words(12, 7)),  # a repeated id
    (5, words(80, 2) + " end"),  # a near copy
    (6, ""),
    (7, None),
    (None, words(40, 8)),
    (None, None),
    (8, " \t\r\n "),
    (9, words(60_000, 9)),
    (10, "the same line of words\n" * 12),
    (11, "a▁b  c\x1cd <0x0A> 日本 𝄞 <|endoftext|> it's 12.5!"),
]


def documents(spark, texts=TEXTS):
    """The texts with extra columns whose names clash with those the operators add."""
    return spark.createDataFrame([(i, t, 1, "x", "y") for i, t in texts], SCHEMA)
