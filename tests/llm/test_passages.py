import hashlib
import random
import re

from slotflow.llm.jobs import repeated_passages
from slotflow.llm.passages import remove_repeated_passages
from tests.llm.samples import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(texts, size=13):
    seen, out = {}, {}
    for doc, text in enumerate(texts):
        words = WORD.findall(text or "")
        gone, own = set(), []
        for k in range(len(words) - size + 1):
            window = tuple(words[k:k + size])
            own.append(window)
            if seen.get(window, doc) < doc:
                gone |= set(range(k, k + size))
        for window in own:
            seen.setdefault(window, doc)
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[doc] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    return out


def mixed_texts(seed, count, vocabulary=None):
    rng = random.Random(seed)
    vocabulary = vocabulary or [f"w{k}" for k in range(300)] + ["été", "日本"]
    shared = [sentence(rng, rng.randint(5, 60), vocabulary) for _ in range(12)]
    texts = odd_texts()
    for _ in range(count):
        parts = [sentence(rng, rng.randint(0, 40), vocabulary)]
        for _ in range(rng.randint(0, 3)):
            parts += [rng.choice(shared), sentence(rng, rng.randint(0, 15), vocabulary)]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    return texts + texts[-6:] + ["a b " * 40, "a b " * 30]


def test_removal_equals_brute_force(spark, tmp_path):
    texts = mixed_texts(6, 200)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = repeated_passages(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected(texts)


def test_the_text_is_left_without_the_passage(spark):
    passage = sentence(random.Random(3), 20)
    texts = [passage, f"Été  one,\n\n{passage}\nand\ttwo ", f"日本 {passage}", passage, None, " a  b\n"]
    rows = remove_repeated_passages(documents(spark, texts)).collect()
    assert {r.doc_id: r.text for r in rows} == {0: passage, 1: "Été  one,\n\nand\ttwo ", 2: "日本 ", 3: "", 4: None, 5: " a  b\n"}


def test_empty_table_null_and_repeated_ids(spark):
    text = sentence(random.Random(1), 30)
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
    docs = spark.createDataFrame([(None, text, 1), (5, text, 2), (5, text, 3), (8, text, 4), (9, None, 5)],
                                 "doc_id bigint, text string, found int")
    rows = [(r.doc_id, r.n_removed) for r in remove_repeated_passages(docs).collect()]
    assert sorted(rows, key=str) == sorted([(None, 0), (5, 0), (5, 0), (8, 30), (9, 0)], key=str)
