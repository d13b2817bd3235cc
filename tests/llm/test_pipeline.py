"""The stages of the corpus pipeline, on a small table set written for the test."""

import pytest

import corpus_pipeline
from carelens.llm.tables import written

NAMES = "lang source _id _row _word _gone _at score predicted n_lines row likely".split()
# Made-up texts: good ones are prose, bad ones repeat one sign.
PROSE = "Every morning the baker {i} opens the old door and sweeps the floor before number {k} comes in."
FOOTER = "This line stands below every second document of the made-up site."
ITEM = "Which of the seven rivers named in the second chapter flows past the ruined mill near the border town"


def _text(i):
    return "\n".join(PROSE.format(i=f"x{i}y", k=f"{i}-{k}") for k in range(12))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = {i: _text(i) + (f"\n{FOOTER}" if i % 2 else "") for i in range(60)}
    texts |= {100: _text(7) + " One more word.", 101: _text(3), 102: f"{_text(500)}\n{ITEM}\n{_text(501)}", 103: None, 104: ""}
    texts |= {200 + i: "$$$ !!! " * (20 + i) for i in range(30)}
    rows = [(i, t, len(t or ""), *[f"{i} {n}" for n in NAMES]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "n_chars", *NAMES])
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 200), 0) for i in texts if i % 3 or i >= 200]
    spark.createDataFrame(labels, "doc_id long, quality long, toxic long").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_keeps_clean_documents_and_all_columns(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = written(stage(spark, docs, corpus), "pipeline-test")
        assert out.columns == docs.columns
        rows = {r.doc_id: r for r in out.collect()}
        assert all(r[n] == f"{i} {n}" for i, r in rows.items() for n in NAMES)
        kept[name], docs = rows, out
    clean = set(range(60))
    assert clean <= set(kept["quality classifier"]) and not any(i >= 200 for i in kept["quality classifier"])
    assert sum(FOOTER in (r.text or "") for r in kept["line dedup"].values()) == 1
    # Documents 100 and 101 repeat lines of others, so line dedup already takes most of them.
    assert clean <= set(kept["near duplicates"]) and 101 not in kept["near duplicates"]
    assert clean <= set(kept["decontamination"]) and 102 not in kept["decontamination"]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(kept["decontamination"])


def test_pipeline_of_an_empty_table(spark, corpus, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{corpus}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
