import collections
import hashlib
import random

import numpy as np
import pytest

from slotflow.llm.jobs import repeated_bytes
from slotflow.llm.repeats import remove_repeated_bytes
from slotflow.llm.suffixes import suffix_array
from tests.llm.samples import documents, odd_texts, sentence
from tests.llm.test_passages import mixed_texts


@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"abcz\xff\x00", bytes(range(256))])
def test_suffixes_are_in_order(alphabet):
    rng = random.Random(len(alphabet))
    for n in [0, 1, 2, 3, 10, 200, 700]:
        raw = bytes(rng.choice(alphabet) for _ in range(n))
        raw += raw[: n // 2]
        assert suffix_array(np.frombuffer(raw, np.uint8), len(raw)).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def expected(texts, length):
    raws = [(t or "").encode() for t in texts]
    count = collections.Counter(r[i:i + length] for r in raws for i in range(len(r) - length + 1))
    for doc, r in enumerate(raws):
        gone = set()
        for i in range(len(r) - length + 1):
            if count[r[i:i + length]] > 1:
                gone |= set(range(i, i + length))
        spans = sum(i - 1 not in gone for i in gone)
        yield doc, len(r), len(gone), spans, bytes(b for i, b in enumerate(r) if i not in gone)


@pytest.mark.parametrize("length, inner", [(60, 40), (33, 8), (400, 256)])
def test_removal_equals_brute_force(spark, tmp_path, length, inner):
    texts = mixed_texts(length, 80) + ["ab" * 600, "x" * 900, sentence(random.Random(2), 300) * 2]
    rows = remove_repeated_bytes(documents(spark, texts), length, inner).collect()
    want = list(expected(texts, length))
    assert sorted((*r[:4], bytes(r.kept or b"")) for r in rows) == want
    assert {r.doc_id for r in rows if r.kept is None} == {k for k, t in enumerate(texts) if t is None}
    if length == 400:
        documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
        assert sorted(map(tuple, repeated_bytes(spark, str(tmp_path)).collect())) == [
            (*w[:4], hashlib.sha256(w[4]).hexdigest()) for w in want]


def test_empty_table_null_and_repeated_ids(spark):
    assert remove_repeated_bytes(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a" + "b" * 399), (None, None), (2, odd_texts()[-1]), (2, "a" + "b" * 399)],
                                 "doc_id bigint, text string")
    rows = [(r.doc_id, r.n_removed) for r in remove_repeated_bytes(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 400), (None, 0), (2, 5000), (2, 400)], key=str)
