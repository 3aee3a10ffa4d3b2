"""Wager line parsing: accepted forms, rejects with reasons, time formats and de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from slotflow.operators import spins as S
from slotflow.sources import wagers as W

# Invented wager records for the tests, in the game server's log format.
GOOD = ('{"time":"03/28/2014 06:15","wagerOutcome":"WIN","creditsTotal":730,"creditsWagered":3,"creditsWon":12,'
        '"reels":[{"yoffset":20,"symbol":"Cherry"},{"yoffset":-5,"symbol":"Seven"},{"yoffset":-60,"symbol":"Double bars"}],'
        '"currencyWagered":{"value":0.75},"currencyWon":{"value":3.00},"restrictedCurrencyTotal":null}')


def _parse(spark, lines, fmt="MM/dd/yyyy HH:mm", skip="false"):
    rows = [(i, "logs/a.log", line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id long, file string, line string")
    manifest = spark.createDataFrame([("logs/a.log", "ds", fmt, skip)],
                                     "file string, dataset string, time_format string, skip string")
    return {r["line_id"]: r for r in W.parse_wager_lines(W.select_wager_lines(df, manifest)).collect()}


def test_surplus_brace_and_drifting_field_are_accepted(spark):
    bare = GOOD.replace('"restrictedCurrencyTotal":null', '"restrictedCurrencyTotal":12.5')
    nested = GOOD.replace('"restrictedCurrencyTotal":null', '"restrictedCurrencyTotal":{"value":3.0}')
    got = _parse(spark, [GOOD, GOOD + "}", bare, nested + "}"])
    assert all(r["reason"] is None for r in got.values())
    assert got[1]["symbols"] == ["Cherry", "Seven", "Double bars"]
    assert got[0]["ts"] == dt.datetime(2014, 3, 28, 6, 15)


def test_rejects_name_the_failed_check(spark):
    lines = [
        "", "INFO  [pool-1-thread-1] flush ok 12", GOOD[:80], GOOD + "}}", GOOD + " trailing",
        GOOD.replace('"reels":[', '"reels":[],"x":['), GOOD.replace('"symbol":"Double bars"', '"symbol":null'),
        GOOD.replace('"creditsTotal":730', '"creditsTotal":9.5'),
        GOOD.replace('"creditsWon":12', '"creditsWon":"n/a"'),
        GOOD.replace('"creditsWagered":3,', ''),
    ]
    got = _parse(spark, lines)
    reasons = [got[i]["reason"] for i in range(len(lines))]
    assert reasons[0] == "empty line"
    assert reasons[1] == reasons[2] == reasons[3] == reasons[4] == "not a single JSON object"
    assert reasons[5] == "reels missing or empty"
    assert reasons[6] == "null symbol"
    assert reasons[7] is not None and reasons[8] is not None and reasons[9] is not None


def test_time_must_match_the_whole_format(spark):
    def with_time(t):
        return GOOD.replace("03/28/2014 06:15", t)
    got = _parse(spark, [with_time("1/6/2014 2:20"), with_time("03/28/2014 06:15:33.123"),
                         with_time("13/45/2014 10:10"), GOOD.replace('"time":"03/28/2014 06:15"', '"time":null'),
                         with_time("2/29/2013 1:00")])
    assert got[0]["ts"] == dt.datetime(2014, 1, 6, 2, 20)
    assert all(got[i]["ts"] is None for i in (1, 2, 3, 4))
    assert all(got[i]["reason"] is None for i in range(5))
    millis = _parse(spark, [with_time("03/28/2014 06:15:33.123"), GOOD], fmt="MM/dd/yyyy HH:mm:ss.SSS")
    assert millis[0]["ts"] == dt.datetime(2014, 3, 28, 6, 15, 33, 123000)
    assert millis[1]["ts"] is None


def test_skipped_and_unlisted_files_are_not_read(spark):
    assert _parse(spark, [GOOD], skip=" TRUE") == {}
    assert len(_parse(spark, [GOOD], skip="no")) == 1
    assert len(_parse(spark, [GOOD], skip=None)) == 1


def test_five_reels_and_unknown_symbols_are_kept(spark):
    five = GOOD.replace('{"yoffset":-60,"symbol":"Double bars"}',
                        '{"yoffset":-60,"symbol":"Double bars"},{"symbol":"Wild","yoffset":0},{"symbol":"Seven","yoffset":1}')
    got = _parse(spark, [five])
    assert got[0]["symbols"] == ["Cherry", "Seven", "Double bars", "Wild", "Seven"]


def test_distinct_ignores_offsets_and_counts_copies(spark):
    moved = GOOD.replace("-2200", "-1900")
    parsed = W.flat_spins(W.parse_wager_lines(W.select_wager_lines(
        spark.createDataFrame([(0, "f", GOOD), (1, "f", GOOD + "}"), (2, "f", moved)],
                              "line_id long, file string, line string"),
        spark.createDataFrame([("f", "ds", "MM/dd/yyyy HH:mm", "")],
                              "file string, dataset string, time_format string, skip string"))))
    rows = S.distinct_spins(parsed).collect()
    assert len(rows) == 1 and rows[0]["copies"] == 3


def test_filters_on_spins(spark):
    spins = spark.createDataFrame(
        [(1, "a", ["Cherry", "Jackpot", "Blank"]), (2, "b", ["Blank", "cherry", "Blank"]), (3, None, ["Seven"]),
         (4, "tower", ["Blank", "Cherry", "Seven"])],
        "line_id long, dataset string, symbols array<string>")
    assert [r["line_id"] for r in S.spins_on_reel(spins, 2, ["Jackpot", "Cherry"]).collect()] == [1, 4]
    assert [r["line_id"] for r in S.filter_in_list(spins, "dataset", "a,b, tower").orderBy("line_id").collect()] == [1, 2]
    assert [r["line_id"] for r in S.exclude_symbol(spins, "Blank").collect()] == [3]
    cols = S.reel_columns(spins.where(F.col("line_id") == 3), 5).collect()[0]
    assert (cols["reel1"], cols["reel2"], cols["reel5"]) == ("Seven", None, None)
