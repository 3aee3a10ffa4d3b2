import collections
import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from slotflow.llm.jobs import packed_sequences
from slotflow.llm.packing import Encoder, deal, pack
from tests.llm.samples import odd_texts, sentence

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


TOKENIZER = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def whole(text):
    return TOKENIZER.encode(text, add_special_tokens=False).ids


def test_encoding_by_pieces_equals_encoding_whole_texts():
    rng = random.Random(2)
    encode = Encoder(PATH, most=50).ids
    parts = [" ", " ", "  ", "\n", "\t", "\xa0", "a", "It's", "été", "12", "!", "<|endoftext|>", "日本", "word", " w", "'s"]
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(1500)]
    for k in range(0, len(texts), 40):
        for text, ids in zip(texts[k:], encode(texts[k:k + 40])):
            assert list(array("I", ids)) == whole(text), repr(text)


def test_dealing_follows_the_shares_and_what_is_owed():
    turns = deal([6000, 3000, 1000], [.6, .3, .1], [0., 0., 0.], 100, 10)
    in_window = collections.defaultdict(collections.Counter)
    for q, _, length, window, _ in turns.tolist():
        in_window[window][q] += length
    assert all(sum(c.values()) == 100 and abs(c[0] - 60) <= 10 and abs(c[1] - 30) <= 10 for c in in_window.values())
    first = deal([1000, 1000], [.5, .5], [0., 100.], 100, 10)
    assert first[0].tolist()[:3] == [1, 0, 100]


def test_every_id_lies_in_one_piece(spark, tmp_path):
    rng = random.Random(4)
    texts = odd_texts() + [sentence(rng, rng.randint(1, 900)) for _ in range(120)]
    rows = [(k, t, rng.choice(["a", "a", "a", "b", None]), "x") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, part string")
    pieces = pack(docs, PATH, window=256, quantum=64, part_bytes=60_000).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert len(by_doc) == len(texts)
    for doc, own in by_doc.items():
        ids, at = whole(texts[doc] or "") + [0], 0
        for p in sorted(own, key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            at += p.length
            assert list(array("I", p.ids)) == ids[p.start:at]
        assert at == len(ids)
    ends = []
    for own in by_sequence.values():
        at = 0
        for p in sorted(own, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        ends.append(at)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for p in packed_sequences(spark, str(tmp_path), PATH).collect():
        ids = whole(texts[p.doc_id] or "") + [0]
        assert p.ids_crc32 == zlib.crc32(array("I", ids[p.start:p.start + p.length]).tobytes())
    assert max(ends) == 256 and sum(e < 256 for e in ends) <= sum(len(t or "") for t in texts) * 2 // 60_000 + 1


def test_weights_empty_table_and_null_ids(spark):
    schema = "doc_id bigint, text string, source string"
    assert pack(spark.createDataFrame([], schema), PATH).count() == 0
    docs = spark.createDataFrame([(None, "one", None), (None, None, "b"), (1, "two", "a")], schema)
    assert pack(docs, PATH, weights={"a": 3., "b": 1.}).count() == 3
