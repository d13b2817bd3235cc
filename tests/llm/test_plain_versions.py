"""Chat formatting, personal data and languages against plain versions; all rows are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from carelens.llm.chat_format import ChatTemplate, conversation_digests, format_conversations
from carelens.llm.language_mixture import detect_languages, held_out, train
from carelens.llm.personal_data import personal_data

PIECES = [
    "a@b.c", "x.y+z@mail-1.example.org", "@", "no@dot", "1.2.3.4", "256.1.1.1", "010.0.0.255", "1.2.3", "1.2.3.4.5",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "0000 0000 0000 00", "12345678901234567890123",
    "+1 (555) 010-9999", "+49 30 1234567", "+1 555", "+1.555.010.9999 ext", "word", "é", "\n", " ", "-", "2024", "+", ".",
]


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _plain_spans(text):
    """Fixed patterns, leftmost without overlap, and then their checks."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return {kind: [m.span() for m in re.finditer(pattern, text) if valid(m)] for kind, (pattern, valid) in kinds.items()}


def test_base_spans_of_random_texts(spark):
    choose = random.Random(7)
    texts = ["".join(choose.choice(PIECES) + choose.choice(["", " ", ", "]) for _ in range(choose.randint(0, 12))) for _ in range(800)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kind string")
    for row in personal_data(docs).collect():
        spans = _plain_spans(texts[row.doc_id])
        order = sorted((start, n, f"{kind}:{start}:{end}") for n, (kind, found) in enumerate(spans.items()) for start, end in found)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [len(found) for found in spans.values()], texts[row.doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(s for _, _, s in order).encode()).hexdigest(), texts[row.doc_id]


def test_digests_of_formatted_conversations(spark):
    template = ChatTemplate()
    texts = [None, "", "plain", r"\### Assistant: </turn> ok", "### ", ": ", "\\1\\0", "line\nbreak </turn>\n", "Ünï 😀"]
    choose = random.Random(3)
    turns = [(c, t, choose.choice(["system", "user", "assistant", None, "a: b"]), choose.choice(texts)) for c in range(60) for t in range(c % 7 + 1)]
    rows = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, loss string").repartition(4)
    segments = format_conversations(rows, template)
    lengths = {r.conv_id: r.n for r in segments.groupBy("conv_id").agg(F.sum(F.length("text")).alias("n")).collect()}
    got = {r.conv_id: r for r in conversation_digests(segments, template).collect()}
    assert len(got) == 60
    for conv, row in got.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        learned = "".join(text for role, text in own if role == "assistant")
        marks = sum(len(template.turn_start + template.role_end + template.turn_end) + len(template.escape(role)) + len(template.escape(text)) for role, text in own)
        assert row.n_turns == len(own) and row.formatted_chars == lengths[conv] == marks
        assert row.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").filter("lang is not null and text rlike '[a-z]{3}'")
    found = detect_languages(docs.filter(held_out()), train(docs.filter(~held_out()))).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang_pred = lang").count() >= 0.98 * found.count() > 0
