import random
import re
import string
from collections import Counter

import pytest

from slotflow.llm import phrases
from tests.llm.samples import odd_texts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def mined(rows, min_count, top):
    """The same phrases by plain counting of every run of words."""
    out = []
    for lang in {lang or "und" for lang, _ in rows}:
        f, n = Counter(), 0
        for text in (text for other, text in rows if (other or "und") == lang):
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                for size in (1, 2, 3):
                    f.update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, phrase.decode(), -a, left, right, n, -score)
                for k, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_phrases_equal_plain_counting(spark, top):
    rng = random.Random(3)
    words = ["the", "The", "river", "Été", "日本", "of", "salt", "gate", "a-b", "$"]
    joints = [" ", " ", " ", "  ", "\t", ". ", ",", "\n"]
    texts = odd_texts() + ["".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randint(1, 120))) for _ in range(120)]
    rows = [(rng.choice(["en", "fr", None]), text) for text in texts]
    rows += rows[:20]
    table = spark.createDataFrame(rows, "lang string, text string")
    got = sorted(tuple(r) for r in phrases.collocations(table, 10, top).collect())
    assert got and got == mined(rows, 10, top)


def test_scores_stay_exact_beyond_64_bits(spark):
    table = spark.createDataFrame([(10**13, 10**13 + 7, 10**13 + 9)], "a bigint, l bigint, r bigint")
    assert table.select(phrases._score("a", "l", "r")).first()[0] == 10**6 * 10**26 // ((10**13 + 7) * (10**13 + 9))


def test_empty_table_and_extra_columns(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
    rows = [("en", "salt gate " * 12, 1, 2, "x")]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string, n int, first int, phrase string"))
    assert {r.phrase for r in found.collect()} == {"salt gate salt", "gate salt gate"}
