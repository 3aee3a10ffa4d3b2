"""Cases at the edges of the parsers, the stores and the price bands.  All log lines are made up."""

import time

from pyspark.sql import functions as F

from slotflow.functions.html_fields import page_fields
from slotflow.operators.cars import price_clusters
from slotflow.operators.counts import reel_symbol_counts
from slotflow.operators.logs import embedded_reels, kv_map
from slotflow.plans import wagers
from slotflow.sources.text import read_wager_logs
from slotflow.sources.wagers import parse_wager_lines

SPIN = '{"reels":[{"symbol":"Seven"}],"creditsTotal":7,"creditsWagered":1,"creditsWon":0,"wagerOutcome":"LOSE","time":"x"}'


def test_only_one_json_object_is_a_spin(spark):
    lines = [SPIN, SPIN + "}", SPIN + "} ", SPIN + "] noise", SPIN.replace('"', "'"), f"{SPIN},{SPIN}", SPIN + "]", SPIN + ',{"_end":1}']
    rows = [(k, "f", line, "d", "MM/dd/yyyy HH:mm") for k, line in enumerate(lines)]
    parsed = parse_wager_lines(spark.createDataFrame(rows, "line_id int, file string, line string, dataset string, time_format string"))
    assert {r.line_id for r in parsed.where("reason IS NULL").collect()} == {0, 1, 2}


def test_a_symbol_named_like_the_class_is_not_counted(spark):
    spins = spark.createDataFrame([("d", ["Any bars"]), ("d", ["Single bar"])], "dataset string, symbols array<string>")
    assert {r.symbol: r.n for r in reel_symbol_counts(spins).collect()} == {"Any bars": 1, "Single bar": 1}


def test_embedded_payload_is_one_object(spark):
    texts = ["", '{"reels":[]},{"reels":[]}', '{"reels":[{"symbol":"Seven"}]}']
    rows = [(k, "gwos/a/gw.os.log.1", f"a\tb\t{'x' * 60} reels got: '{t}' end") for k, t in enumerate(texts)]
    got = embedded_reels(spark.createDataFrame(rows, "line_id int, file string, line string")).collect()
    assert {r.line_id for r in got if r.payload is not None} <= {2}


def test_long_messages_parse_in_nearly_linear_time(spark):
    def seconds(pairs):
        text = "#".join(f"k{k}#v{k}" for k in range(pairs))
        events = spark.range(100).select(F.concat(F.lit(text + "#n#"), F.col("id").cast("string")).alias("m"))
        start = time.perf_counter()
        sizes = events.select(F.size(kv_map(F.col("m"))).alias("n")).distinct().collect()
        assert [r.n for r in sizes] == [pairs + 1]
        return time.perf_counter() - start
    seconds(10)
    assert seconds(1000) < 20


def test_listed_logs_are_read_once_each(spark, tmp_path):
    for name in ["logs/b.log", "x/logs/b.log", "logs/with space+plus.log"]:
        path = tmp_path / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name + "\n")
    files = [str(tmp_path / n) for n in ["logs/b.log", "x/logs/b.log", "logs/with space+plus.log"]]
    got = read_wager_logs(spark, spark.createDataFrame([(f,) for f in files], "file string"))
    assert sorted((r.file, r.line) for r in got.collect()) == sorted((f, f[len(str(tmp_path)) + 1:]) for f in files)
    assert "NestedLoop" not in got._jdf.queryExecution().toString()


def test_page_text():
    title, text, _, _ = page_fields("<title>T</title><body><svg><title>icon</title></svg>bo<b>ld</b><p>next</p></body>")
    assert (title, text) == ("T", "bold next")
    assert page_fields("<title>T</title><p>no body tag</p>")[1] == "no body tag"


def test_prices_lie_in_their_band(spark):
    prices = spark.range(60).select(F.col("id").alias("trim_id"), F.pow(F.lit(1.2), F.col("id")).alias("msrp"), F.lit("suv").alias("body_type"))
    assert price_clusters(prices).where("msrp < band_low OR msrp >= band_high").count() == 0


def test_building_a_report_runs_no_job_on_the_data(spark, small):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("building", "")
    for query in (wagers.rtp_report, wagers.rtp_report_exact, wagers.rtp_mode_comparison):
        query(spark, small)
    jobs = [tracker.getJobInfo(j) for j in tracker.getJobIdsForGroup("building")]
    spark.sparkContext.setJobGroup("other", "")
    assert all(tracker.getStageInfo(s) is None or tracker.getStageInfo(s).numTasks == 1 for j in jobs if j for s in j.stageIds)
    assert len(jobs) <= 3 * 4  # one read of the schema for each table
