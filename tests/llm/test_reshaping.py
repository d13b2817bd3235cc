"""Conversation tries, main texts of pages and fill-in-the-middle texts, each against a plain version.

All rows are made up for the tests.
"""

from collections import defaultdict

import pytest

from carelens.llm import conversation_trie as tries
from carelens.llm.fill_in_middle import MiddleFormat, fill_in_middle, restore
from carelens.llm.main_text import extract_main_text, main_text
from pyspark.sql import functions as F

HELLO, ANSWER = ("user", "Hello"), ("assistant", "Hi, what can I do?")
CONVERSATIONS = {
    1: [HELLO, ANSWER, ("user", "Sort a list")],
    2: [HELLO, ANSWER],
    3: [HELLO, ANSWER, ("user", "Sort a list")],
    4: [HELLO, ANSWER, ("user", "Sort a list"), ("assistant", "")],
    5: [("user", None), (None, "Ünïcode")],
    6: [HELLO] * 3000,
    7: [HELLO] * 1500 + [ANSWER] * 700,
    8: [],
}


def _expected_nodes(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        turns = tuple((role or "", text or "") for role, text in turns)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, ends = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n])
        for n, m in members.items()
    }


def _turn_rows(spark, conversations):
    rows = [(c, i or None, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(5)


def test_conversation_trie(spark):
    ids = spark.createDataFrame([(c,) for c in CONVERSATIONS], "conv_id long")
    trie = tries.conversation_trie(_turn_rows(spark, CONVERSATIONS), ids)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    rows = [tuple(r) for r in trie.nodes.select(columns).collect()]
    assert len(rows) == len(set(rows))
    assert set(rows) == _expected_nodes(CONVERSATIONS)
    ended = trie.ends.join(trie.nodes.select("node", "depth"), "node").collect()
    assert {r.conv_id: r.depth for r in ended} == {c: len(t) for c, t in CONVERSATIONS.items()}


def test_conversation_trie_without_conversations(spark):
    none = _turn_rows(spark, CONVERSATIONS).filter("conv_id < 0")
    assert tries.conversation_trie(none).nodes.count() == 0
    nameless = _turn_rows(spark, {1: [HELLO]}).withColumn("conv_id", F.lit(None).cast("long"))
    assert tries.conversation_trie(nameless).nodes.count() == 0


@pytest.mark.parametrize("low,high", [(0, 1), (0, 7), (5, 10), (6, 7), (1023, 2048)])
def test_fattest_number(low, high):
    assert tries.fattest(low, high) == max(range(low + 1, high + 1), key=lambda n: n & -n)


PROSE = "A long sentence, with commas, that goes on for a while and then ends. " * 3
PAGES = [
    (None, ""),
    ("", ""),
    ("only words", "only words"),
    ("<article><h1></h1></article><footer>Imprint</footer>", ""),
    ("<nav>Home</nav><article><h1>Title</h1><p>One<br>two &amp;&nbsp;three &lt;b&gt;<p><b>Four</article><footer>x", "Title\nOne two & three <b>\nFour"),
    (f"<body class='has-sidebar'><div id=pageMenu>{PROSE}</div><div><h2>Title</h2><div><p>{PROSE}</p></div><div>Short.</div></div>", f"Title\n{PROSE.strip()}\nShort."),
    (f"<main><article><p>Short</p><aside>{PROSE}</aside></article><div class='comment-list'><article class=comment>{PROSE}</article></div></main>", "Short"),
    (f"<article><p>{PROSE}</p><ul><li>one<li>two</ul><ul><li><a href=a>Next</a><li><a href=b>Last</a></ul></article>", f"{PROSE.strip()}\none\ntwo"),
    (f"<p>{PROSE}<script>var a = '<p>code</p>';</script><!-- <p>note</p> --><style>p{{}}</style>", PROSE.strip()),
    ('<article><p title="a > b">shown</p><p title="never ends>more</p><p>last a < b', "shown\nmore\nlast a < b"),
    ("<article>" + "<div>word " * 3000 + "</article>", "\n".join(["word"] * 3000)),
]


@pytest.mark.parametrize("page,text", PAGES)
def test_main_text(page, text):
    assert main_text(page or "") == text


def test_main_texts_of_a_table(spark):
    rows = [(i, page, "kept", "other") for i, (page, _) in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, text string")
    got = extract_main_text(pages, ["page_id", "url"])
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    assert sorted(map(tuple, got.collect())) == sorted((i, "kept", t, len(t)) for i, (_, t) in enumerate(PAGES) for _ in range(2))
    assert extract_main_text(pages.filter("page_id < 0"), ["page_id"]).count() == 0


TEXTS = [None, "", "a", "héllo 😀\r\n wörld", "with <S> inside", "ends with <", "$1 \\2 \\E", "x" * 300_000 + "y"]


def test_fill_in_middle(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)] + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string")
    got = fill_in_middle(docs).withColumn("back", restore(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    texts = {i: t or "" for i, t, _ in rows}
    forms = set()
    for row in got:
        text = texts[row.doc_id]
        assert (row.n, row.back) == (len(text), text)
        forms.add(row.form)
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None
            continue
        a, b = row.prefix_chars, row.prefix_chars + row.middle_chars
        parts = {"psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}
        assert row.output == parts[row.form]
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.filter("doc_id < 0")).count() == 0


def test_fill_in_middle_of_words_with_other_marks(spark):
    form = MiddleFormat("[pre]", "$suf\\E", "{mid}", changed_percent=100)
    docs = spark.range(40).selectExpr("id as doc_id", "concat('one two  three four', id) as text")
    got = fill_in_middle(docs, unit=r"(?:\s*\S+)", form=form).withColumn("back", restore(F.col("output"), F.col("form"), form))
    assert {r.n for r in got.collect()} == {4}
    assert got.filter("form <> 'plain'").count() == 40
    assert got.join(docs, "doc_id").filter("back = text").count() == 40


def test_ambiguous_marks_are_refused():
    with pytest.raises(ValueError):
        MiddleFormat("<<", "<b", "<c")
