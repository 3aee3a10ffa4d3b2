"""The addresses and numbers in these tests are made up."""
import hashlib
import random
import re
import time

import pytest

from slotflow.llm import personal_data as pd_
from tests.llm.samples import documents, odd_texts

PIECES = ["a.b", "@", "mail", ".", "org", "x@y.de", "@@", " ", "-", "1", "12", "255", "300", "4111111111111111", "+", "+49 ",
          "(030)", "555", "é", "\n", "4111 1111 1111 1111", "10.0.0.1", "0010.1.1.1", "_", "%", "1234567"]


def luhn(number):
    total = 0
    for k, c in enumerate(reversed(number)):
        d = int(c) * (1 + k % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def base(text):
    out = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if max(map(int, m[0].split("."))) <= 255]
    out += [("card", m) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
            if 16 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)]
    out += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
            if 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
    return [(k, m.start(), m.end()) for k, m in out]


def test_plain_identifiers_equal_plain_patterns(spark):
    rng = random.Random(9)
    texts = odd_texts() + ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25))) for _ in range(1500)]
    for row in pd_.personal_spans(documents(spark, texts)).collect():
        want = base(texts[row.doc_id] or "")
        text = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest(), (texts[row.doc_id], row.spans, text)
        assert [row[f"n_{k}"] for k in pd_.KINDS] == [sum(x[0] == k for x in want) for k in pd_.KINDS]


@pytest.mark.parametrize("text, kind, source", [
    ("write jane.doe (at) example (dot) org today", "email", "jane.doe (at) example (dot) org"),
    ("write jane.doe at example dot org today", "email", "jane.doe at example dot org"),
    ("é jоhn@example.org!", "email", "jоhn@example.org"),
    ("mail jo​hn＠example.org.", "email", "jo​hn＠example.org"),
    ("call plus four nine three zero five five five one two three now", "phone",
     "plus four nine three zero five five five one two three"),
    ("card ４１１１ １１１１ １１１１ １１１１ ok", "card", "４１１１ １１１１ １１１１ １１１１"),
    ("write jane@example dot org today", "email", "jane@example dot org"),
    ("call:plus 4 9 3 0 5 5 5 1 2 3", "phone", "plus 4 9 3 0 5 5 5 1 2 3"),
    ("host one nine two dot one six eight dot one dot seven up", "ip", "one nine two dot one six eight dot one dot seven"),
])
def test_disguised_identifiers_are_reported_at_their_source(text, kind, source):
    found = pd_.search_all(text.encode())
    assert (kind, text.index(source), text.index(source) + len(source), False) in found


def test_the_quick_test_passes_every_text_that_normalising_changes():
    rng = random.Random(5)
    pieces = [" ", " ", "  ", "\t", "\x0b", "\x1f", "\u2028", "-", ", ", "(", "[ ", ")", " }", "<", ">", ".", "@", "at", "AT", "dot", "Dot",
              "punto", "po\u0131nt", "arroba", "plus", "one", "zéro", "ZÉRO", "FÜNF", "un", "4", "5", "12", "jane", "x.org", "é", "\u05be", "\u2e40"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 16))) for _ in range(40_000)]
    texts += [" ".join(rng.choice(["plus", "one", "ZÉRO", "4", "5", "dot"]) for _ in range(8)) for _ in range(500)]
    texts += [chr(c) for c in range(0x80, 0x20000) if not 0xD800 <= c < 0xE000]
    changed = [text for text in texts if pd_.Normalised(text).changed]
    assert len(changed) > 5000
    assert [text for text in changed if not pd_.may_be_disguised(text.encode())] == []


def test_clean_texts_stay_clean():
    for text in ["We met at noon. The dot is small.", "one two three, go", "Меня зовут Анна", "un deux trois soleil",
                 "look at this. it is fine", "version 1.2.3 and 2.0"]:
        assert pd_.search_all(text.encode()) == []


def test_empty_table(spark):
    assert pd_.personal_spans(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_very_long_runs_take_little_time():
    start = time.process_time()
    for text in ("7" * 1_000_000, "a\u00a0b" + " " * 1_000_000 + "( at", "1." * 300_000, "+1" + " " * 500_000, "\u00a0" + "( " * 300_000):
        assert pd_.search_all(text.encode()) == [] or text.startswith("1.")
    assert time.process_time() - start < 30


def test_brackets_right_after_each_other():
    # This address is made up.
    spans = pd_.search_all("jane [at] example [dot] org, x (at)  (dot) y".encode())
    assert ("email", 0, 27, False) in spans
