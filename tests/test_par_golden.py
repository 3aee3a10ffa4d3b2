"""PAR sheet and RTP on the game's published sample counts, both modes, and the formula's laws."""

from __future__ import annotations

import itertools

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotflow.operators import counts as C
from slotflow.operators import par as P

# Sample symbol counts per reel (reels 1, 2, 3) as published with the game's PAR sheet.
SAMPLE_COUNTS = {
    "Blank": (100, 94, 96),
    "Cherry": (26, 24, 12),
    "Single bar": (15, 23, 15),
    "Double bars": (6, 11, 12),
    "Triple bars": (19, 20, 23),
    "Seven": (10, 2, 22),
    "Jackpot": (7, 9, 3),
}
# The game's paytable: code, symbol, run length, award in credits.
SAMPLE_PAYTABLE = [
    ("jjj", "Jackpot", 3, 1500), ("jj-", "Jackpot", 2, 50), ("j--", "Jackpot", 1, 5),
    ("ccc", "Cherry", 3, 25), ("cc-", "Cherry", 2, 5), ("c--", "Cherry", 1, 1),
    ("777", "Seven", 3, 500), ("b3b3b3", "Triple bars", 3, 90), ("b2b2b2", "Double bars", 3, 50),
    ("b1b1b1", "Single bar", 3, 30), ("ababab", "Any bars", 3, 10),
]


def _counts(spark, table, dataset="sample"):
    rows = [(dataset, s, i + 1, int(n)) for s, ns in table.items() for i, n in enumerate(ns) if n > 0]
    return spark.createDataFrame(rows, "dataset string, symbol string, reel int, n bigint")


def _paytable(spark, rows=SAMPLE_PAYTABLE):
    return spark.createDataFrame(rows, "code string, symbol string, run_length int, award bigint")


def _report(spark, table, exact: bool, paytable=SAMPLE_PAYTABLE):
    counts = _counts(spark, table)
    if exact:
        with_bars = C.with_any_bars(counts)
        sheet = P.par_sheet_exact(with_bars, _paytable(spark, paytable))
    else:
        sheet = P.par_sheet(C.with_any_bars(counts), _paytable(spark, paytable))
    return {r["code"]: r for r in P.rtp_report(sheet).collect()}


def test_classic_mode_matches_published_sheet(spark):
    report = _report(spark, SAMPLE_COUNTS, exact=False)
    # Published lines of the classic sheet: hits and payout.
    assert (int(report["jjj"]["hits"]), int(report["jjj"]["payout"])) == (189, 283500)
    assert (int(report["jj-"]["hits"]), int(report["jj-"]["payout"])) == (14490, 724500)
    assert (int(report["j--"]["hits"]), int(report["j--"]["payout"])) == (367080, 1835400)
    assert (int(report["ccc"]["hits"]), int(report["ccc"]["payout"])) == (7488, 187200)
    assert (int(report["cc-"]["hits"]), int(report["cc-"]["payout"])) == (137904, 689520)
    assert (int(report["c--"]["hits"]), int(report["c--"]["payout"])) == (1223898, 1223898)
    assert int(report["ababab"]["minus"]) == 14707
    assert int(report["ababab"]["payout"]) == 932930
    row = report["jjj"]
    assert (row["total1"], row["total2"], row["total3"]) == (223, 237, 233)
    assert int(row["total_out"]) == 7078398
    assert int(row["cycles"]) == 12314283
    assert round(row["rtp"], 6) == 57.481203


def test_exact_mode_removes_the_double_count(spark):
    report = _report(spark, SAMPLE_COUNTS, exact=True)
    row = report["jjj"]
    assert (row["total1"], row["total2"], row["total3"]) == (183, 183, 183)
    assert int(report["jj-"]["hits"]) == 11340
    assert int(report["c--"]["hits"]) == 706914
    assert int(row["total_out"]) == 5508714
    assert int(row["cycles"]) == 6128487
    assert round(row["rtp"], 6) == 89.887015
    assert len(report) == 11


def test_overlap_adjustment_example(spark):
    # Worked example of the Any bars overlap: reel totals 202/158/138.
    table = {"Triple bars": (16, 17, 12), "Single bar": (23, 21, 17), "Double bars": (12, 14, 17),
             "Blank": (151, 106, 92)}
    report = _report(spark, table, exact=True)
    assert int(report["b3b3b3"]["hits"]) == 3264
    assert int(report["b1b1b1"]["hits"]) == 8211
    assert int(report["b2b2b2"]["hits"]) == 2856
    assert int(report["ababab"]["hits"]) == 121992
    assert int(report["ababab"]["minus"]) == 14331
    assert int(report["ababab"]["payout"]) == 1076610


def test_classic_mode_drops_symbol_missing_on_a_reel(spark):
    table = dict(SAMPLE_COUNTS)
    table["Seven"] = (10, 0, 22)
    report = _report(spark, table, exact=False)
    assert "777" not in report
    assert report["jjj"]["total2"] == 237 - 2


def test_products_do_not_wrap(spark):
    big = {s: tuple(n * 100_000 for n in ns) for s, ns in SAMPLE_COUNTS.items()}
    report = _report(spark, big, exact=True)
    assert int(report["jjj"]["cycles"]) == (183 * 100_000) ** 3
    assert round(report["jjj"]["rtp"], 6) == 89.887015


def _brute_force_total_out(table, paytable):
    reels = [[(s, ns[i]) for s, ns in table.items() if ns[i] > 0] for i in range(3)]
    bars = {"Single bar", "Double bars", "Triple bars"}
    total = 0
    for combo in itertools.product(*reels):
        weight = combo[0][1] * combo[1][1] * combo[2][1]
        syms = [c[0] for c in combo]
        specific = False
        for code, symbol, k, award in paytable:
            if symbol == "Any bars":
                continue
            if all(syms[i] == symbol for i in range(k)) and all(syms[i] != symbol for i in range(k, 3)):
                total += weight * award
                if symbol in bars:
                    specific = True
        for code, symbol, k, award in paytable:
            if symbol == "Any bars" and all(s in bars for s in syms[:k]) and not specific:
                total += weight * award
    return total


count_st = st.integers(min_value=0, max_value=40)


@settings(max_examples=12, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(st.tuples(count_st, count_st, count_st), min_size=7, max_size=7))
def test_exact_total_out_equals_enumeration(spark, values):
    names = ["Blank", "Cherry", "Single bar", "Double bars", "Triple bars", "Seven", "Jackpot"]
    table = dict(zip(names, values))
    if any(sum(v[i] for v in values) == 0 for i in range(3)):
        return
    report = _report(spark, table, exact=True)
    want = _brute_force_total_out(table, SAMPLE_PAYTABLE)
    assert int(next(iter(report.values()))["total_out"]) == want


def test_scaling_counts_leaves_exact_rtp_unchanged(spark):
    doubled = {s: tuple(3 * n for n in ns) for s, ns in SAMPLE_COUNTS.items()}
    a = _report(spark, SAMPLE_COUNTS, exact=True)["jjj"]["rtp"]
    b = _report(spark, doubled, exact=True)["jjj"]["rtp"]
    assert abs(a - b) < 1e-9


def test_scaled_awards_rule(spark):
    paytable = _paytable(spark)
    codes = spark.createDataFrame([("jjj",), ("ccc",), ("c--",), ("777",), ("zzz",)], "code string")
    got = {(r["code"], r["factor"]): r["scaled"]
           for r in P.scaled_awards(paytable, codes, [2, -1, -2, 0, 5]).collect()}
    assert got[("jjj", 2)] == 3000
    assert got[("jjj", -1)] == 1500
    assert got[("ccc", -2)] == 12
    assert got[("c--", -2)] == 0
    assert got[("777", 0)] == 0
    assert got[("zzz", 5)] == 1


def test_saved_counts_any_bars_is_replaced_not_added(spark):
    rows = [("d", s, i + 1, int(n)) for s, ns in SAMPLE_COUNTS.items() for i, n in enumerate(ns)]
    rows += [("d", "Any bars", 1, 999), ("d", "Any bars", 2, 1), ("d", "Any bars", 3, 50)]
    saved = spark.createDataFrame(rows, "dataset string, symbol string, reel int, total bigint")
    counts = C.saved_named_counts(saved)
    bars = {r["reel"]: r["n"] for r in counts.where(F.col("symbol") == "Any bars").collect()}
    assert bars == {1: 40, 2: 54, 3: 50}
    report = {r["code"]: r for r in P.rtp_report(P.par_sheet(counts, _paytable(spark))).collect()}
    assert round(report["jjj"]["rtp"], 6) == 57.481203
