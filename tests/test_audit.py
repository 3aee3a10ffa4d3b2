"""Payout, revenue and reel checks against plain counting over small cases."""

import json
import math
import random
from decimal import Decimal
from itertools import product

from slotflow.functions.stats import chi_square_tail
from slotflow.operators import audit, counts, par
from slotflow.sources.wagers import parse_wager_lines

PAYTABLE = [("jjj", "Jackpot", 3, 100), ("jj-", "Jackpot", 2, 10), ("j--", "Jackpot", 1, 2), ("b1", "Single bar", 3, 30),
            ("any", "Any bars", 3, 5), ("c--", "Cherry", 1, 1)]


def paytable(spark):
    return spark.createDataFrame(PAYTABLE, "code string, symbol string, run_length int, award bigint")


def spins_of(spark, rows):
    return spark.createDataFrame(rows, "dataset string, symbols array<string>, credits_wagered int, credits_won int")


def test_pay_lines_of_all_triples(spark):
    symbols = ["Jackpot", "Blank", "Single bar", "Double bars", "Cherry", "Any bars"]
    got = audit.due_credits(spins_of(spark, [("d", list(t), 2, 0) for t in product(symbols, repeat=3)]), paytable(spark)).collect()
    assert len(got) == 6**3
    for row in got:
        codes = [(symbol == "Any bars", code, award) for code, symbol, run, award in PAYTABLE
                 if [s in counts.BAR_SYMBOLS if symbol == "Any bars" else s == symbol for s in row.symbols] == [k < run for k in range(3)]]
        _, code, award = min(codes, default=(0, None, 0))
        assert (row.code, row.due) == (code, 2 * award), row


def test_variance_equals_all_triples(spark):
    rng = random.Random(4)
    rows = [("d", [rng.choice(["Jackpot", "Blank", "Single bar", "Triple bars", "Any bars"]) for _ in range(3)], 1, 0) for _ in range(60)]
    report = par.rtp_report(par.par_sheet_exact(counts.reel_symbol_counts(spins_of(spark, rows)), paytable(spark)))
    found = par.rtp_confidence(report).first()
    triples = [[r[1][k] for r in rows] for k in range(3)]
    awards = {tuple(r.symbols): r.due for r in audit.due_credits(
        spins_of(spark, [("d", list(t), 1, 0) for t in product(*map(set, triples))]), paytable(spark)).collect()}
    paid = [awards[t] for t in product(*triples)]
    mean = sum(paid) / len(paid)
    variance = sum(p * p for p in paid) / len(paid) - mean**2
    assert found.spins == 60 and abs(found.rtp - 100 * mean) < 1e-6 and abs(found.variance - variance) < 1e-6
    assert abs(found.high - found.rtp - 196 * (variance / 60) ** 0.5) < 1e-6 and found.too_small == (found.margin > 10)


def test_a_symbol_named_like_the_class_counts_as_a_spin(spark):
    rows = [("d", ["Any bars", "Blank", "Blank"], 1, 0), ("d", ["Single bar", "Blank", "Blank"], 1, 0)]
    raw = counts.reel_symbol_counts(spins_of(spark, rows))
    sheet = par.par_sheet_exact(raw, paytable(spark)).where("code = 'any'").first()
    assert (sheet.total1, sheet.r1) == (2, 1)
    exact = {(r.symbol, r.reel): r.n for r in counts.exact_symbol_counts(raw).collect()}
    assert exact["Any bars", 1] == 1 and exact["Blank", 2] == 2
    assert {r.symbol for r in counts.named_symbol_counts(raw).where("reel = 1").collect()} == {"Single bar", "Any bars"}


def test_tail_probabilities():
    # Known values of the chi-square distribution.
    for x, df, p in [(3.841458821, 1, 0.05), (5.991464547, 2, 0.05), (16.91897760, 9, 0.05), (23.20925116, 10, 0.01), (0, 3, 1),
                     (124.3421134, 100, 0.05)]:
        assert abs(chi_square_tail(x, df) - p) < 1e-8


def test_outliers_equal_pearsons_formula(spark):
    rng = random.Random(7)
    rows = [(d, s, r, rng.randint(1, 90)) for d in "abc" for r in (1, 2) for s in "uvwxy" if rng.random() < 0.8] + [("a", "only", 3, 5), ("b", "only", 3, 9)]
    got = {(r.dataset, r.reel): r for r in audit.reel_strip_outliers(
        spark.createDataFrame(rows, "dataset string, symbol string, reel int, n bigint")).collect()}
    table = {(d, r, s): n for d, s, r, n in rows}
    for (d, reel), row in got.items():
        symbols = {s for _, r, s in table if r == reel}
        own = {s: table.get((d, reel, s), 0) for s in symbols}
        rest = {s: sum(n for (e, r, t), n in table.items() if r == reel and t == s and e != d) for s in symbols}
        n, m, chi2 = sum(own.values()), sum(rest.values()), 0
        for s in symbols:
            for count, total in ((own[s], n), (rest[s], m)):
                expected = (own[s] + rest[s]) * total / (n + m)
                chi2 += (count - expected) ** 2 / expected
        assert (row.spins, row.df) == (n, len(symbols) - 1)
        if reel == 3:
            assert row.chi2 is None and row.p_value is None
        else:
            assert abs(row.chi2 - chi2) < 1e-9 * max(1, chi2) and abs(row.p_value - chi_square_tail(chi2, row.df)) < 1e-9
    alone = spark.createDataFrame([("a", "x", 1, 3), ("a", "y", 1, 3)], "dataset string, symbol string, reel int, n bigint")
    assert tuple(audit.reel_strip_outliers(alone).first()) == ("a", 1, 6, None, 1, None)


# This record is made up.
RECORD = {"reels": [{"symbol": "Cherry"}], "creditsTotal": 40, "creditsWagered": 2, "creditsWon": 0, "wagerOutcome": "LOSE", "time": "02/11/2014 09:30"}


def parsed(spark, lines):
    rows = [(k, "f", line, "d", "MM/dd/yyyy HH:mm") for k, line in enumerate(lines)]
    return parse_wager_lines(spark.createDataFrame(rows, "line_id bigint, file string, line string, dataset string, time_format string"), money=True)


def test_amounts_are_exact_and_texts_are_none(spark):
    cases = {'{"value":1.005}': "1.01", '{"value":1.004999999999999999}': "1.00", '{"value":7}': "7.00", '{"value":"3.20"}': None, "4.5": None,
             '{"value":null}': None, '{"value":-0.125}': "-0.13", '{"value":1.005e0}': "1.01", "null": None, '{"value":12345678901234567.89}': "12345678901234567.89",
             '{"value":true}': None, '{"value":[1]}': None, '"x"': None}
    lines = [json.dumps(RECORD)[:-1] + f',"currencyWagered":{money},"currencyWon":{{"value":1}}}}' for money in cases]
    got = {r.line_id: r for r in parsed(spark, lines).collect()}
    assert all(r.reason is None and r.won == 1 for r in got.values())
    assert [got[k].wagered for k in range(len(cases))] == [None if v is None else Decimal(v) for v in cases.values()]
    again = audit.gaming_revenue(parsed(spark, lines * 2)).collect()
    assert [r.asDict() for r in again] == [r.asDict() for r in audit.gaming_revenue(parsed(spark, lines)).collect()]
    assert again[0].unpriced == 1 and again[0].spins == len({v for v in cases.values()})


def test_white_space_around_a_record(spark):
    line = json.dumps(RECORD)
    lines = [line + "\r", line + "}\r", "\t" + line + "}\t", " \r\n" + line, line + "}}\r", "\t"]
    reasons = {r.line_id: r.reason for r in parsed(spark, lines).collect()}
    assert [reasons[k] is None for k in range(6)] == [True, True, True, True, False, False]


def reel_rows(rng, n, days=6):
    """Spins of two datasets: in 'new' the first reel changes on day 4, in 'old' nothing changes."""
    rows = []
    for k in range(n):
        day = k % days + 1
        first = rng.choice(["Seven", "Blank", None, "Wild"] if k % 2 and day >= 4 else ["Blank", "Blank", "Cherry"])
        second = rng.choice(["Blank", "Seven", "Cherry"])
        rows.append(("new" if k % 2 else "old", [first, second, "Blank" if first == "Blank" else second], day))
    return rows


def test_dependence_equals_the_full_table(spark):
    rows = reel_rows(random.Random(8), 400) + [("one", ["Blank"] * 3, 1)]
    found = {(r.dataset, r.reel_a, r.reel_b): r for r in audit.reel_dependence(
        spark.createDataFrame(rows, "dataset string, symbols array<string>, day int")).collect()}
    assert len(found) == 9
    for (dataset, a, b), row in found.items():
        pairs = [(s[a - 1], s[b - 1]) for d, s, _ in rows if d == dataset]
        left, right = ({p[k] for p in pairs} for k in (0, 1))
        df, chi2 = (len(left) - 1) * (len(right) - 1), 0
        for x, y in product(left, right):
            expected = sum(p[0] == x for p in pairs) * sum(p[1] == y for p in pairs) / len(pairs)
            chi2 += (pairs.count((x, y)) - expected) ** 2 / expected
        assert (row.spins, row.df) == (len(pairs), df)
        if df:
            tail = chi_square_tail(chi2, df)
            assert abs(row.chi2 - chi2) < 1e-6 and abs(row.p_value - (tail if tail >= 1e-9 else 0)) < 1e-9
        else:
            assert row.chi2 is None and row.p_value is None


def test_strip_changes_equal_a_test_of_every_day(spark):
    rows = reel_rows(random.Random(9), 600) + [("one day", ["Blank", "Seven", "Blank"], 1), ("one day", ["Seven"] * 3, 1),
                                               ("same", ["Blank"] * 3, 1), ("same", ["Blank"] * 3, 2)]
    rows += [("tied", [s] * 3, day) for day in (1, 2, 3) for s in ("Blank", "Seven")]
    spins = spark.createDataFrame(rows, "dataset string, symbols array<string>, day int")
    per_day = counts.reel_symbol_counts(spins, ["dataset", "day"])
    found = {(r.dataset, r.reel): tuple(r)[2:] for r in audit.reel_strip_changes(per_day.where("not of_class")).collect()}
    want = {}
    for dataset, reel in product({r[0] for r in rows}, (1, 2, 3)):
        shown = [(day, s[reel - 1]) for d, s, day in rows if d == dataset]
        days, symbols = sorted({day for day, _ in shown}), {s for _, s in shown}
        tests = []
        for day in days[1:]:
            sides = [[s for d, s in shown if (d >= day) == later] for later in (False, True)]
            g = 2 * sum(side.count(s) * math.log(side.count(s) * len(shown) / len(side) / sum(s == t for _, t in shown))
                        for side in sides for s in symbols if s in side)
            tests.append((-abs(round(g, 6)), day, len(sides[0]), len(sides[1])))
        if tests and len(symbols) > 1:
            g, day, early, late = min(tests)
            p = min(1.0, chi_square_tail(-g, len(symbols) - 1) * len(tests))
            want[dataset, reel] = (day, early, late, -g, len(symbols) - 1, p if p >= 1e-9 else 0.0)
    assert found.keys() == want.keys() and found["new", 1][0] == 4 and found["tied", 2][:4] == (2, 2, 4, 0.0)
    for key, row in found.items():
        assert row[:3] == want[key][:3] and row[4] == want[key][4], key
        assert abs(row[3] - want[key][3]) < 2e-6 and abs(row[5] - want[key][5]) < 1e-6
