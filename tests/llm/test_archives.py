import gzip

import pytest

from slotflow.llm import archives


def arc(version, records, ending=b"\n"):
    """A made-up archive file."""
    names = b" ".join(x.encode() for x in archives.ARC_FIELDS[version])
    about = version + b" 0 test\n" + names + b"\n"
    out = b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(about) + about + b"\n"
    if version == b"2":
        out = b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 t.arc %d\n" % len(about) + about + b"\n"
    for url, date, body in records:
        more = b" 200 - - 0 t.arc" if version == b"2" else b""
        out += b"%s 1.2.3.4 %s text/html%s %d\n" % (url, date, more, len(body)) + body + ending
    return out


@pytest.mark.parametrize("version", [b"1", b"2"])
def test_records_follow_declared_lengths(version):
    records = [(b"http://a/1", b"20010203040506", b"line\nhttp://x 1.2.3.4 20010203040506 text/html 3\nabc"),
               (b"http://a/2", b"20010203040507", b"")]
    for content in (arc(version, records), gzip.compress(arc(version, records, b"\n\n"))):
        assert [(f["url"].encode(), f["date"].encode(), d) for f, d in archives.read_arc(content)] == records


def test_damage_is_skipped():
    content = arc(b"1", [(b"http://a/1", b"20010203040506", b"one")]) + b"broken header\n" + arc(
        b"1", [(b"http://a/2", b"20010203040506", b"two")]) + b"http://a/3 1.2.3.4 20010203040506 text/html 99\ncut off"
    assert [d for _, d in archives.read_arc(content)] == [b"one", b"two"]


def test_round_trip_with_revisits(spark):
    same, http = b"x" * 100, b"HTTP/1.0 200 OK\r\nServer: t\r\n\r\n"
    files = [arc(b"1", [(b"http://a/2", b"20010203040507", http + same), (b"http://a/1", b"20010203040506", same)]),
             arc(b"2", [(b"http://a/3", b"20010203040508", same), (b"http://a/4", b"20010203040509", b"small"),
                        (b"http://a/5", b"20010203040509", b"small"), (b"http://a/6", b"20010203040510", "é\r\n\r\n".encode())]), b"", None]
    rows = archives.convert(spark.createDataFrame([(f,) for f in files], "content binary"), payloads=True).collect()
    found = {r.uri[-1]: r for r in rows}
    assert {k: (r.record_type, r.refers_to_uri, r.payload_bytes) for k, r in found.items()} == {
        "1": ("response", None, 100), "2": ("revisit", "http://a/1", 100), "3": ("revisit", "http://a/1", 100),
        "4": ("response", None, 5), "5": ("response", None, 5), "6": ("response", None, 6)}
    assert bytes(found["6"].payload) == "é\r\n\r\n".encode() and found["2"].payload_digest == found["1"].payload_digest
    assert archives.convert(spark.createDataFrame([], "content binary")).count() == 0
