import random

import numpy as np
from pyspark.sql import functions as F

from slotflow.llm import fingerprints as fp
from tests.llm.samples import documents, odd_texts, sentence


def test_spans_and_agreement_equal_plain_comparison():
    rng = random.Random(2)
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice("ab日") for _ in range(rng.randint(0, 200))) for _ in range(60)]
    hashes, whole = fp.PrefixHashes(texts), "".join(texts)
    spans = [sorted(rng.choices(range(len(whole) + 1), k=2)) for _ in range(400)]
    one, other = hashes.spans(*np.array(spans).T)
    seen = {}
    for (a, b), *codes in zip(spans, one.tolist(), other.tolist()):
        assert seen.setdefault((b - a, *codes), whole[a:b]) == whole[a:b]
    a, b = np.array([rng.choices(range(len(whole)), k=2) for _ in range(400)]).T
    most = len(whole) - np.maximum(a, b)
    for i, j, m, n in zip(a, b, most, hashes.agree(a, b, most)):
        assert whole[i:i + n] == whole[j:j + n] and (n == m or whole[i + n] != whole[j + n])


def test_hashes_of_a_text_longer_than_many_blocks():
    text = "".join(map(chr, np.random.default_rng(1).integers(33, 1000, 200_000)))
    hashes, value = fp.PrefixHashes(["x" * 70_001, text]), 0
    for c in map(ord, text):
        value = (value * fp.BASES[0] + c) % fp.PRIMES[0]
    assert hashes.spans(hashes.starts[1:2], hashes.starts[2:])[0][0] == value


def test_equal_texts_alone_have_equal_fingerprints():
    rng = random.Random(4)
    texts = sorted({t or "" for t in odd_texts()} | {sentence(rng, n) for n in range(1, 300)})
    found = fp.fingerprints(texts)
    assert len(set(found)) == len(texts)
    assert found == [fp.fingerprints([t])[0] for t in texts]
    assert fp.fingerprints([]) == []


def test_likeness_follows_the_common_part():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(3000)]
    for n in (200, 2000, 20_000):
        a, b = sentence(rng, n, words), sentence(rng, n, words)
        cut = 2 * len(a) // 3
        base, edited, moved, other = fp.fingerprints([a, a[:cut] + b[cut:], b[:len(b) // 2] + a[:len(a) // 2], b])
        assert fp.likeness_of(base, base) == 1
        assert abs(fp.likeness_of(base, edited) - 2 / 3) < 0.2
        assert abs(fp.likeness_of(base, moved) - 1 / 2) < 0.25
        assert fp.likeness_of(base, other) < 0.05
        assert fp.likeness_of(edited, base) == fp.likeness_of(base, edited)
    empty, short, same = fp.fingerprints(["", "ab", "x" * 5000])
    assert fp.likeness_of(empty, empty) == 1 and fp.likeness_of(empty, short) == fp.likeness_of(same, short) == 0


def test_columns_nulls_and_clashing_names(spark):
    texts = odd_texts()
    rows = spark.createDataFrame([(k, t, "other", 1) for k, t in enumerate(texts)] * 2, "doc_id bigint, text string, more string, level int")
    got = fp.with_fingerprints(rows, {"text": "own", "more": "others"}, ["doc_id", "text", "level"])
    got = got.withColumn("near", fp.likeness("own", "others")).withColumn("start", fp.agreeing_start("text", F.lit("one two x"))).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        assert row.own == fp.fingerprints([row.text or ""])[0] and 0 <= row.near <= 1
        assert row.start == {"one": 3, "one two": 7}.get(row.text, 0)
    assert fp.with_fingerprints(documents(spark, []), {"text": "own"}, ["doc_id"]).count() == 0

