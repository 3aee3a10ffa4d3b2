import random
import re

import pytest

from slotflow.llm import quality
from tests.llm.samples import documents, odd_texts, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 90)).replace(" of ", "\n") for _ in range(150)]
    rows = quality.quality_verdicts(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = measured(texts[row.doc_id])
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == want
        assert row.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (row.kept and row.base_failed)


def test_policies_and_ablations_use_the_stored_bits(spark):
    texts = ["short", "| " * 60, " ".join(f"w{k}" for k in range(80)), "| " * 30 + " ".join(f"v{k}" for k in range(40))]
    rows = quality.ledger(documents(spark, texts))
    kept = {r.doc_id: r.kept for r in quality.judge(rows, quality.STRICT).collect()}
    assert kept == {0: False, 1: False, 2: True, 3: False}
    only_length = quality.Policy("t", ("few_words",))
    assert {r.doc_id for r in quality.judge(rows, only_length).where("kept").collect()} == {1, 2, 3}
    cost = {r.rule: r for r in quality.ablations(rows, quality.STRICT).collect()}
    assert cost["few_words"].failed == 1 and cost["few_words"].alone == 1
    assert cost["symbols"].failed == 2
    alone = quality.removed_alone(rows).collect()
    assert {(r.rule, r.doc_id, r.n_words) for r in alone} == {("few_words", 0, 1), ("symbols", 3, 70)}
    assert all(sum(r.rule == rule for r in alone) == cost[rule].alone for rule in cost)
    assert {r.doc_id for r in quality.removed_alone(rows, only_length).collect()} == {0}


def test_empty_table_null_ids_and_extra_columns(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert quality.quality_verdicts(empty).count() == 0
    odd = spark.createDataFrame([(None, "a", 1), (None, None, 2), (7, "b", 3), (7, "b", 3)],
                                "doc_id bigint, text string, kept int")
    assert quality.quality_verdicts(odd).count() == 4


def test_unknown_rule_is_an_error():
    with pytest.raises(KeyError):
        _ = quality.Policy("x", ("no_such_rule",)).mask
