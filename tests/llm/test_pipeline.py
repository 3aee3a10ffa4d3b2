"""The documents in this test are made up."""
import random

import corpus_pipeline
from tests.llm.samples import sentence


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    texts = [sentence(rng, 80, [f"w{k}" for k in range(500)]) for _ in range(12)]
    leak = sentence(rng, 12, [f"b{k}" for k in range(90)])
    rows = [(k, t, "en", "s", len(t)) for k, t in enumerate(texts)]
    rows += [(20, texts[0] + " more", "en", "s", 1), (21, texts[1][:40], "en", "s", 1), (22, texts[2].replace("w", "v") + " " + leak, "en", None, 1),
             (23, texts[3].replace("w", "u") + ' token = "abcdefgh12"', None, "s", 1), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, leak)], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        left.append({r.doc_id for r in docs.collect()})
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    clean = set(range(12)) | {23}
    assert left == [clean | {20, 22}, clean | {22}, clean, clean]
    assert "[assign]" in docs.where("doc_id = 23").first().text
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in pieces} == clean
    assert all(len(r.ids) == 4 * r.length > 0 for r in pieces)
