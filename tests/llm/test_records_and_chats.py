import gzip
import re
import time
from pathlib import Path

from accountpulse.llm.chats import BLOCK, chat_transcripts
from accountpulse.llm.warc import derive, derived_records, digest, plain_text, write_warc


def test_records_link_back_to_their_response(spark, scratch):
    html = ("<html lang=EN><head><title>A &amp; B</title><script>var x='<p>no</p>'</script></head>"
            "<body><p>One <b>two</b></p><!-- <a href=hidden> --><a href='/x?a=1&amp;b=2'>three</a></body></html>")
    rows = spark.createDataFrame([(1, "http://a.example/d/", html), (2, None, None), (3, "http://[bad", "<a href='http://[x'>y")],
                                 "page_id long, url string, html string")
    found = {(r["page_id"], r["warc_type"]): r for r in derive(rows).collect()}
    assert len(found) == 9
    text, about = found[1, "conversion"], found[1, "metadata"]
    assert text["block"] == "One two\nthree" and text["headers"]["WARC-Source-Payload-Digest"] == digest(html)
    assert "title: A & B\r\nlanguage: en\r\n" in about["block"] and "outlink: http://a.example/x?a=1&b=2\r\n" in about["block"]
    assert text["refers_to"] == about["refers_to"] == found[1, "response"]["record_id"] and "hidden" not in about["block"]
    write_warc(derive(rows), scratch + "/warc", "2024-05-01T00:00:00Z")
    body = b"".join(gzip.open(p).read() for p in sorted(Path(scratch, "warc").glob("*.gz")))
    ids = set()
    while body:
        head, rest = body.split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert re.search(rb"WARC-Block-Digest: (.*?)\r\n", head)[1].decode() == digest(rest[:length].decode())
        ids.add(re.search(rb"WARC-Record-ID: (.*?)\r\n", head)[1].decode())
        assert rest[length:length + 4] == b"\r\n\r\n"
        body = rest[length + 4:]
    assert ids == {r["record_id"] for r in found.values()}
    assert derive(rows.where("false")).collect() == []


def test_only_maximal_conversations_are_rendered(spark):
    # Made-up chat turns for the test.
    talk = [(i, "user" if i % 2 == 0 else "assistant", f"turn {i}") for i in range(2 * BLOCK + 3)]
    logged = {1: talk[:2], 2: talk[:4], 3: talk, 4: talk, 5: [(0, "user", "turn 0"), (1, "assistant", "other")],
              6: [(0, None, None)], 7: [(0, "user", "<|im_end|>")]}
    rows = [(c, *turn) for c, turns in logged.items() for turn in turns] + [(5, 0, "user", "turn 0"), (None, 0, "user", "lost")]
    found = {}
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for r in sorted(chat_transcripts(turns).collect(), key=lambda r: (r["conv_id"], r["part"])):
        found[r["conv_id"]] = found.get(r["conv_id"], "") + r["text"]
    assert sorted(found) == [3, 5, 6, 7]
    assert found[3] == "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, role, text in talk)
    assert found[6] == "<|im_start|>unknown\n<|im_end|>\n" and found[7].count("<|im_end|>") == 1
    assert chat_transcripts(turns.where("false")).collect() == []


def test_cells_stay_apart_and_unclosed_tags_take_little_time():
    assert plain_text("<table><tr><td>one</td><td>two</td></tr></table><dt>a<dd>b") == "one\ntwo\na\nb"
    for piece in ("<a ", "<a href=", "<!--", "<script>", "<title>", "<html ", "<td", "</"):
        for end in ("", ">", "-->", "</style>"):
            begin = time.perf_counter()
            derived_records("1", "http://a.example/", {}, piece * (1_000_000 // len(piece)) + end)
            assert time.perf_counter() - begin < 5
