import itertools
import random
import re

from slotflow.llm import repair

SOUND = re.compile(r"(s?(ua)+)?")


def cheapest(codes):
    """The least (cost, audit) over all edits: every audit that leads to each state is kept with its cost."""
    paths = {("", ""): 0}
    for code in [*codes, None]:
        for _ in range(4):
            for (state, audit), cost in list(paths.items()):
                role = "a" if state == "u" else "u"
                key = (role, audit + "I")
                paths[key] = min(cost + 2, paths.get(key, 99))
        if code is None:
            break
        after = {}
        for (state, audit), cost in paths.items():
            options = [(state, "D", 3)]
            if code != "x":
                extra = int(code.isupper())
                wanted = "a" if state == "u" else "u"
                if code.lower() == wanted or code.lower() == "s" and state == "":
                    options.append((code.lower(), "K", extra))
                options.append((wanted, "R", 2 + extra))
            for new, edit, more in options:
                key = (new, audit + edit)
                after[key] = min(cost + more, after.get(key, 99))
        least = min(after.values())
        paths = {k: c for k, c in after.items() if c <= least + 8}
    return min((cost, audit) for (state, audit), cost in paths.items() if state in ("", "a"))


def audit_of(plan):
    return plan.translate(str.maketrans("UAua", "RRII"))


def test_edits_equal_an_exhaustive_search():
    for codes in itertools.chain.from_iterable(itertools.product("sSuaoUx", repeat=n) for n in range(4)):
        cost, plan = repair.cheapest_edits("".join(codes))
        assert (cost, audit_of(plan)) == cheapest(codes), codes
    rng = random.Random(6)
    for _ in range(60):
        codes = "".join(rng.choices("suaoSUAOx", [1, 5, 5, 1, 1, 2, 2, 1, 2], k=rng.randint(4, 7)))
        cost, plan = repair.cheapest_edits(codes)
        assert (cost, audit_of(plan)) == cheapest(codes), codes


def test_blocks_do_not_change_the_edits(monkeypatch):
    rng = random.Random(9)
    found = {}
    for size in (64, 3):
        monkeypatch.setattr(repair, "BLOCK", size)
        repair.cheapest_edits.cache_clear()
        rng.seed(9)
        for _ in range(80):
            codes = "".join(rng.choices("suaoSUAOx", [1, 9, 9, 1, 1, 2, 2, 1, 1], k=rng.randint(0, 40)))
            assert found.setdefault(codes, repair.cheapest_edits(codes)) == repair.cheapest_edits(codes)
    repair.cheapest_edits.cache_clear()


def test_a_very_long_conversation():
    rng = random.Random(1)
    codes = "".join(c for c in "ua" * 20_000 if rng.random() > 0.05)
    cost, plan = repair.cheapest_edits(codes)
    kept = iter(codes)
    roles = "".join(next(kept) if e == "K" else "" if e == "D" and next(kept) else next(kept) and e.lower() if e in "UA" else e for e in plan)
    assert SOUND.fullmatch(roles) and 0 < cost < len(codes) / 5


# These conversations are made up.
TALKS = {
    1: [(0, "system", "Be kind."), (1, "user", "Hello there."), (2, "assistant", "Hi!")],
    2: [(0, "user", "One?"), (2, "user", "Two?"), (3, "assistant", "cut off he"), (3, "assistant", "cut off he")],
    3: [(None, "assistant", " \n"), (None, None, None)],
    4: [(5, "user", "Alone?")],
}


def repaired(spark, talks, **more):
    rows = [(conv, turn, role, text, 1, "x") for conv, turns in talks.items() for turn, role, text in turns]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, place int, plan string")
    ordered = repair.ordered_messages(table)
    found = repair.diagnose(ordered)
    messages = repair.repaired_messages(ordered, found).orderBy("conv_id", "place", "part").collect()
    return {r.conv_id: r for r in found.collect()}, messages


def test_diagnosis_and_repaired_messages(spark):
    found, messages = repaired(spark, TALKS)
    text = lambda conv: [(m.role, m.text) for m in messages if m.conv_id == conv]
    assert found[1].audit == "KKK" and found[1].cost == 0 and text(1) == [r[1:] for r in TALKS[1]]
    assert tuple(found[2])[1:8] == (1, 0, 1, 1, 2, 6, "KIKKD")
    assert text(2) == [("user", "One?"), ("assistant", ""), ("user", "Two?"), ("assistant", "cut off he")]
    assert tuple(found[3])[1:8] == (0, 2, 0, 0, 1, 6, "DD") and text(3) == []
    assert found[4].audit == "KI" and text(4) == [("user", "Alone?"), ("assistant", "")]


def test_null_conversations_and_an_empty_table(spark):
    found, messages = repaired(spark, {None: TALKS[4]})
    assert found[None].audit == "KI" and [m.text for m in messages] == ["Alone?", ""]
    assert repaired(spark, {}) == ({}, [])
