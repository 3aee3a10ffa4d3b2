"""Small made-up texts, with the odd cases that every operator must handle."""

import random

WORDS = ["la", "mer", "Été", "the", "river", "stone", "a", "under", "naïve", "日本", "wind", "x1", "salt", "gate",
         "of", "north", "bell", "corn", "ash", "oak"]


def sentence(rng: random.Random, n: int, words=WORDS) -> str:
    return " ".join(rng.choice(words) for _ in range(n))


def odd_texts() -> list[str | None]:
    return [None, "", " ", "\n\n", "one", "one two", "  lead and trail  ", "a\tb\x0bc\x0cd\re\nf", "é" * 30,
            "same line\nsame line\nother\nsame line", "# * $ | < > % &", " not split here", "x" * 5000]


def documents(spark, texts, first_id: int = 0):
    rows = [(first_id + k, text) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string")
