"""Conversations and web archives: what is written must be read back unchanged."""

import pytest

from carelens.llm.chat_format import conversation_digests, format_conversations
from carelens.llm.warc import SEGMENT_BYTES, payload_digest, read_archive, unchunked, write_archive


def test_conversations_come_back_from_their_format(spark):
    # Made-up turns; some look like the template's own marks.
    marks = "\\1 ### user: </turn> \\</turn>\n"
    rows = [(1, 1, "assistant", marks), (1, 0, "user", marks), (2, 0, None, None), (2, 0, None, None), (3, 0, "a: b", ""), (4, 0, "system", "s"), (4, 1, "user", "u"), (4, 2, "assistant", "é")]
    segments = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in conversation_digests(segments).collect()}
    assert [(got[i].n_turns, got[i].loss_chars, got[i].order_ok) for i in (1, 2, 3, 4)] == [(2, len(marks), True), (2, 0, False), (1, 0, False), (3, 1, True)]
    assert [r.text for r in segments.filter("loss and conv_id = 4").collect()] == ["é"]
    assert conversation_digests(segments.limit(0)).count() == 0


def test_archives_give_back_all_pages(spark, tmp_path):
    large = "WARC/1.1\r\n\r\n0\r\n" * (SEGMENT_BYTES // 5)
    html = [None, "", "<p>é</p>", "<p>é</p>", large, "a\r\n\r\n", "WARC/1.1\r\n"]
    write_archive(spark.createDataFrame(list(enumerate(html)), "page_id long, html string").selectExpr("*", "'u' AS url"), str(tmp_path / "a"))
    got = {int(r.record_id.split(":")[-1]): r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        owner = max(k for k, t in enumerate(html) if (t or "") == (text or ""))
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].problem) == (len(payload), payload_digest(payload), None)
        assert got[i].refers_to == (None if owner == i else f"urn:page:{owner}")


def test_broken_chunks_raise():
    assert unchunked(b"3;x=y\r\nabc\r\n0\r\n\r\n") == b"abc"
    for body in (b"4\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n"):
        with pytest.raises(ValueError):
            unchunked(body)
