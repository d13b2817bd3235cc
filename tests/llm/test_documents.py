"""Operators on documents, each against a plain version on small, odd rows made up for the test."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest

from carelens.llm.decontamination import contaminated_documents, decontaminate
from carelens.llm.exact_dedup import exact_duplicates
from carelens.llm.language_mixture import detect_languages, train as train_languages
from carelens.llm.line_dedup import drop_repeated_lines
from carelens.llm.packing import best_fit_decreasing, fewest_bins, pack, token_pieces
from carelens.llm.personal_data import known_identifiers, personal_data
from carelens.llm.quality import score_quality, train as train_quality
from carelens.llm.similarity_join import drop_near_duplicates, similar_components, sketches

SPACE = " \t\n\x0b\x0c\r"
LONG = " ".join(f"w{i % 977}x{i}" for i in range(30_000))
WORDS = [f"word{i}" for i in range(120)]
TEXTS = [
    None,
    "",
    " \t\n ",
    "The same text here,\tonce",
    "The same  text here, once",
    "the same text here, once",
    LONG,
    LONG + " end",
    LONG,
    " ".join(WORDS),
    " ".join(WORDS[:-2]),
    " ".join(WORDS[40:] + WORDS[:40]),
    "A shared line of text\nown line one\n  a SHARED line of text\t\nshort",
    "x\na shared line of text\r\nshort\nown line two, Ünïcode",
    "only one\n\nlast line \x00 with a zero byte é",
]


@pytest.fixture(scope="module")
def docs(spark):
    # The extra columns have names that operators use inside.
    names = "id key n_lines _id _row row _word _gone _at at bin likely slot number label size token component".split()
    rows = [(i, t, *[f"{i} {n}" for n in names]) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, ["doc_id", "text", *names]).repartition(3)


def _unchanged(rows, names="_id _row row _word _gone _at at bin likely slot number label size token component"):
    """Whether columns that operators do not know still hold what the ``docs`` fixture put there."""
    return all(row[name] == f"{row.doc_id} {name}" for row in rows for name in names.split())


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.filter("doc_id < 0")


def test_exact_duplicates(docs, no_docs):
    normal = [re.sub(f"[{SPACE}]+", " ", t or "") for t in TEXTS]
    got = {r.doc_id: r for r in exact_duplicates(docs).collect()}
    for i, text in enumerate(normal):
        first = normal.index(text)
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (first, normal.count(text), first == i)
        assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert exact_duplicates(no_docs).count() == 0


def test_repeated_rows_share_a_result(docs):
    twice = docs.unionByName(docs)
    assert exact_duplicates(twice).count() == 2 * len(TEXTS)
    assert {r.component_id for r in similar_components(twice).filter("doc_id = 9").collect()} == {9}


def _runs(text, size):
    words = re.findall(f"[^{SPACE}]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80), (3, 60)])
def test_similar_components(docs, words, percent):
    sets = [_runs(t, words) for t in TEXTS]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_components(docs, words, percent).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_chains_of_near_copies_form_one_group(spark):
    words = [f"n{i}" for i in range(200)]
    rows = [(i, " ".join(words[i * 4 :] + [f"m{k}" for k in range(i * 4)])) for i in range(40)]
    got = similar_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in got.collect()} == {0}


def test_shared_passages_bring_no_documents_together(spark):
    # Made-up documents that share only a footer, and two pairs of near copies among them.
    footer = " ".join(f"footer{i}" for i in range(40))
    own = lambda i: " ".join(f"own{i}x{k}" for k in range(60))
    rows = [(i, f"{own(i)} {footer}") for i in range(400)] + [(400, f"{own(7)} more {footer}"), (401, f"{own(8)} {footer} end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similar_components(docs).collect()}
    assert got == {i: i for i in range(400)} | {400: 7, 401: 8}
    prefixes = sketches(docs.selectExpr("doc_id as id", "text"), 5, 80).selectExpr("explode(prefix) as token")
    assert prefixes.groupBy("token").count().agg({"count": "max"}).first()[0] <= 2


def test_drop_near_duplicates_keeps_columns(docs, no_docs):
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and _unchanged(kept.collect())
    ids = {r.doc_id for r in kept.collect()}
    assert {0, 1, 2, 6, 9, 14} <= ids and not {7, 8, 10} & ids
    assert drop_near_duplicates(no_docs).count() == 0


def test_drop_near_duplicates_keeps_one_row_of_a_repeated_id(spark):
    text, other, third = " ".join(WORDS), " ".join(WORDS[::-1]), " ".join(WORDS[::2])
    rows = [(None, text), (7, text), (7, text), (5, text + " end"), (5, other), (None, third), (None, third), (8, None), (8, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    assert sorted(map(str, kept.collect())) == sorted(map(str, spark.createDataFrame([rows[i] for i in (3, 4, 5, 7, 8)], kept.schema).collect()))


def test_drop_repeated_lines(docs, no_docs):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(SPACE))
    holders = {}
    for i, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    got = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}
    assert _unchanged(got.values())
    for i, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert drop_repeated_lines(no_docs).count() == 0


def test_pieces_are_the_tokenizers_ids_and_fill_sequences(docs, no_docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    extra = docs.select("doc_id", "_at", "at", "bin", "_id")
    rows = pack(token_pieces(docs, path).join(extra, "doc_id")).collect()
    assert _unchanged(rows, "_at at bin _id")
    for i, text in enumerate(TEXTS):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == i)
        assert own == [(k, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())) for k, at in enumerate(range(0, len(ids), 4096))]
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 4096 and len(ends) == fewest_bins(np.array([r.length for r in rows]), 4096)
    assert pack(token_pieces(no_docs, path)).count() == 0


def test_exchanges_go_on_while_they_save_sequences(spark, monkeypatch):
    monkeypatch.setattr("carelens.llm.packing.PIECES_PER_TASK", 40)
    random = np.random.default_rng(5)
    lengths = [(i, int(n)) for i, n in enumerate(random.integers(20, 70, 3000))]
    rows = pack(spark.createDataFrame(lengths, "id long, length long"), 100).collect()
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    alone = len(best_fit_decreasing(np.array([n for _, n in lengths]), 100)[2])
    assert len(rows) == 3000 and max(ends.values()) <= 100 and len(ends) <= 1.05 * alone, (len(ends), alone)


def test_lower_bound_never_exceeds_a_packing():
    random = np.random.default_rng(1)
    for high in (3, 40, 70, 101):
        lengths = random.integers(1, high, 500)
        bins, offsets, free = best_fit_decreasing(lengths, 100)
        assert fewest_bins(lengths, 100) <= len(free) and free.min() >= 0
        assert np.array_equal(np.bincount(bins, lengths), 100 - free)
    assert fewest_bins(np.array([51, 51, 51]), 100) == 3


def test_benchmark_items_are_found_inside_long_documents(spark, docs, no_docs):
    item = " ".join(f"question{i}" for i in range(40))
    edited = item.replace("question20 ", "").upper()
    rows = [(100, f"{LONG} {item}! {LONG}"), (101, f"start {edited}"), (102, " ".join(item.split()[:20])), (103, None)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (None, item), (4, " ?! ")], "item_id long, text string")
    found = contaminated_documents(texts, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 1)}
    assert {r.doc_id for r in decontaminate(texts, items).collect()} == {102, 103}
    kept = decontaminate(docs, items)
    assert kept.columns == docs.columns and kept.count() == len(TEXTS) and _unchanged(kept.collect())
    assert contaminated_documents(no_docs, items).count() == 0 == contaminated_documents(texts, items.limit(0)).count()


def test_benchmark_items_of_every_length(spark):
    random = np.random.default_rng(3)
    items = [" ".join(f"v{n}" for n in random.integers(0, 30, size)) for size in [*range(1, 16)] * 4 + [25, 60, 130]]
    texts = [" ".join(f"v{n}" for n in random.integers(0, 30, 200)) for _ in range(60)]
    texts += [f"{texts[i % 60]}, {item} {texts[i % 7]}" for i, item in enumerate(items)] + items

    def runs(text, size):
        words = re.findall(r"\w+", text)
        return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}

    wanted = set()
    for i, item in enumerate(items):
        size = min(5, len(item.split()))
        own = runs(item, size)
        wanted |= {(d, i) for d, text in enumerate(texts) if 100 * len(own & runs(text, size)) >= 80 * len(own)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contaminated_documents(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == sorted(wanted)


def test_typographic_punctuation_hides_no_benchmark_item(spark):
    item = "the café doesn't open before nine - \"never\", said Zoë's old friend from the north"
    copy = "the\u00a0café doesn\u2019t open before nine \u2014 \u201cnever\u201d, said Zoë\u2019s old friend\u2026from the north"
    texts = spark.createDataFrame([(1, copy), (2, item), (3, copy.replace("é", "e").replace("nine", "ten"))], "doc_id long, text string")
    for text in (item, copy):
        found = contaminated_documents(texts, spark.createDataFrame([(1, text)], "item_id long, text string")).collect()
        assert {(r.doc_id, r.contained) for r in found} == {(1, 1.0), (2, 1.0)}


def test_personal_data_spans(spark, no_docs):
    rows = [
        (0, None),
        (1, "é a.b@c.de, 1.2.3.4 and 1.2.3.400; card 4111 1111-1111 1111, not 4111 1111 1111 1112"),
        (2, "+1 (555) 123-4567 x_c@d.e@f.gh"),
    ]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0].spans == "" and got[0].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[1].spans == "email:2:10,ip:12:19,card:40:59"
    assert got[2].spans == "phone:0:17,email:18:25"
    assert personal_data(no_docs).count() == 0


def test_texts_are_cut_only_where_a_pattern_was_found(spark, capsys):
    known_identifiers(spark.createDataFrame([(1, "")], "id long, text string")).explain()
    searches = [step for step in capsys.readouterr().out.split("+- ") if "regexp_extract_all(" in step]
    assert len(searches) == 1 and "split(text" not in searches[0]


def test_personal_data_of_repeated_and_missing_ids(spark):
    # Made-up addresses and numbers.
    rows = [(1, "a@b.c"), (1, "to a@b.c"), (1, None), (None, "a@b.c"), (None, None), (2, ""), (3, "1.2.3.4.5.6.7.8 12.1.1.1"), (4, "7 4111111111111111, 4111111111111111")]
    got = sorted((r.doc_id or 0, r.n_email, r.n_ip, r.n_card, r.spans) for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(0, 0, 0, 0, "")] * 2 + [(1, 2, 0, 0, "email:0:5,email:3:8")] * 3 + [
        (2, 0, 0, 0, ""), (3, 0, 3, 0, "ip:0:7,ip:8:15,ip:16:24"), (4, 0, 0, 1, "card:20:36"),
    ]


def test_contexts_of_known_identifiers_reveal_unknown_ones(spark):
    # Made-up phone numbers; the last one has a form that no pattern knows.
    rows = [(i, f"so please call +1 555 010 {1000 + i} today") for i in range(60)] + [(99, "so please call 555-0199x today, room 12b")]
    got = {r.doc_id: r for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99].spans == "phone:15:24" and got[99].n_phone == 0


def test_contexts_are_words_on_the_line_before_an_identifier(spark):
    # Made-up phone numbers after a label that starts the line or the text, or after a word with a digit.
    rows = [(i, f"{WORDS[i]}\nTel: +1 555 010 {1000 + i}\ncall line{i} \t on +1 555 011 {1000 + i}") for i in range(60)]
    rows += [(97, "Tel: 555-0197x"), (98, "other words\nTel:\u00a0\u00a0555-0198x"), (99, "call line2 on 555-1234"), (100, "Tel:\n555-0199x")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(97, 101)] == ["phone:5:14", "phone:18:27", "phone:14:22", ""]


def test_contexts_may_lie_far_before_an_identifier(spark):
    # Made-up phone numbers after a long label and after a long run of spaces.
    label = "telephone-number-of-the-office-that-is-open-on-working-days:"
    rows = [(i, f"{WORDS[i]} and more\n{label} +1 555 010 {1000 + i}\ncall me{' ' * 70}+1 555 011 {1000 + i}") for i in range(60)]
    rows += [(98, f"text before\n{label} 555-0198x"), (99, f"please call me{' ' * 60}555-0199x")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[98].startswith("phone:") and got[99] == "phone:74:83"


def test_found_identifiers_reveal_further_contexts(spark):
    # Made-up phone numbers.  Patterns know only those after "call"; "fax" and then "pager" follow from others found.
    rows = [(i, f"please call +1 555 010 {1000 + i}") for i in range(60)]
    rows += [(100 + i, f"please call 555-01{i:02}x\nmy fax 555-01{i:02}x") for i in range(20)]
    rows += [(200 + i, f"my fax 555-02{i:02}x\nold pager 555-02{i:02}x") for i in range(6)]
    rows += [(300, "old pager 555-0300x"), (301, "room 12b")]
    got = {r.doc_id: r.spans for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[100] == "phone:12:21,phone:29:38" and got[200] == "phone:7:16,phone:27:36"
    assert (got[300], got[301]) == ("phone:10:19", "")


def test_languages_of_mixed_texts(spark, no_docs):
    english, german = "the cat and the other thing that they thought with ", "der hund und die schönen dinge nicht ich auch schlecht "
    rows = [(i, english * 5, "en") for i in range(20)] + [(i, german * 5, "de") for i in range(20, 40)]
    known = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(0, english), (1, german.upper()), (2, english * 30 + german * 10), (3, "12 !?"), (4, None)]
    got = {r.doc_id: r for r in detect_languages(spark.createDataFrame(texts, "doc_id long, text string"), known).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "de", "en", "und", "und"]
    assert got[2].languages == ["en", "de"] and abs(got[2].shares[0] - 0.77) < 0.1
    assert detect_languages(no_docs, known).count() == 0


def test_rare_languages_and_many_in_one_text(spark):
    # Six made-up languages, each with letters of its own; the last one has a single short training text.
    words = {lang: [a + b + c for a in letters for b in letters for c in letters] for lang, letters in zip("abcdef", ("bado", "filu", "geno", "puri", "zomy", "hawe"))}
    rows = [(i, " ".join(words[lang]), lang, lang) for lang in "abcde" for i in range(12)] + [(99, " ".join(words["f"]), "f", "f")]
    known = train_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string, languages string"))
    texts = spark.createDataFrame([(1, " ".join(sum(words.values(), []))), (2, " ".join(words["f"][:9])), (2, " ".join(words["f"][:9]))], "doc_id long, text string")
    got = detect_languages(texts, known).collect()
    assert sorted(got[0].languages) == list("abcdef") and all(abs(s - 1 / 6) < 0.02 for s in got[0].shares)
    assert [r.lang_pred for r in got[1:]] == ["f", "f"]


def test_quality_on_held_out_documents(spark, sf001, docs, no_docs):
    texts, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    model = train_quality(texts, labels.filter("doc_id % 5 <> 0"))
    judged = score_quality(texts, model).join(labels.filter("doc_id % 5 = 0"), "doc_id")
    assert judged.filter("predicted = quality").count() >= 0.95 * judged.count()
    assert score_quality(docs, model).count() == len(TEXTS) and score_quality(no_docs, model).count() == 0
    assert {r.score for r in score_quality(docs, train_quality(texts, labels.limit(0))).collect()} == {0.5}
