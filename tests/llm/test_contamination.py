import hashlib
import random
import re

from slotflow.llm.contamination import overlap_digest
from tests.llm.samples import documents, odd_texts, sentence

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, content in items:
        w = words(content)
        for k in range(max(1, len(w) - 9) if w else 0):
            window = w[k:k + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return (len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))


def test_overlap_equals_brute_force(spark):
    rng = random.Random(8)
    vocabulary = ["alpha", "Beta", "ÉTÉ", "été", "x2", "9", "stone-wall", "the", "of", "and", "日本", "İx"] + [f"q{k}" for k in range(30)]
    contents = [None, "", "...", "the", "of the", sentence(rng, 10, vocabulary)] + [sentence(rng, rng.randint(3, 40), vocabulary) for _ in range(25)]
    items = [(k + 5, t) for k, t in enumerate(contents)] + [(900, contents[8]), (901, contents[8])]
    texts = odd_texts()
    for _ in range(150):
        parts = [sentence(rng, rng.randint(0, 30), vocabulary)]
        for _ in range(rng.randint(0, 3)):
            w = (rng.choice(contents) or "").split()
            a = rng.randint(0, max(0, len(w) - 5))
            parts += [" ".join(w[a:a + rng.randint(5, 40)]).upper() if rng.random() < .3 else " ".join(w[a:])]
            parts += [sentence(rng, rng.randint(0, 12), vocabulary)]
        texts.append(rng.choice([" ", ", ", "\n"]).join(parts))
    got = overlap_digest(documents(spark, texts), spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert tuple(row)[1:] == expected(texts[row.doc_id], items), texts[row.doc_id]


def test_empty_tables_null_and_repeated_ids(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = spark.createDataFrame([(None, "a b c", "x"), (3, "a b c", "y"), (3, None, "z"), (3, "b", "z")],
                                 "doc_id bigint, text string, item_id string")
    assert overlap_digest(docs, none).where("contaminated").count() == 0
    items = spark.createDataFrame([(1, "B c"), (None, "a")], "item_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in overlap_digest(docs, items).collect()) == [
        (0, 3, 2), (3, 0, 0), (3, 1, 0), (3, 3, 2)]
    assert overlap_digest(docs.limit(0), items).count() == 0
