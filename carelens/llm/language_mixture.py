"""Languages of a document and their shares, by expectation-maximisation over its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shingles import passes, string_bytes, whitespace_classes
from carelens.llm.tables import map_batches
from carelens.sources.tables import read_table

#: Letter trigrams are counted in so many buckets for each language.
BUCKETS = 1 << 16
STEPS = 8
#: What a further language must add to the log-likelihood, for each halving of a word's share of the text.
PENALTY = 4.0
#: Share of a language's letters that is spread evenly over all buckets, so that a language with little
#: training text leaves no more room for unseen trigrams than one with much.
EVEN_SHARE = 0.001


def letters_only() -> np.ndarray:
    """Byte table: letters in lower case and all bytes beyond ASCII; 0 for anything else."""
    table = whitespace_classes()
    table[[b for b in range(128) if not chr(b).isalpha()]] = 0
    return table


def _trigrams(raw: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A bucket for each letter with its neighbours, where words start among them, and each text's first word."""
    edges = bounds - bounds[0]
    data = np.zeros(len(raw := raw[bounds[0] : bounds[-1]]) + 2, np.uint32)
    data[1:-1] = table[raw]
    here = np.flatnonzero(data[1:-1])
    codes = (data[here] * np.uint32(0x9E3779B1) + data[here + 1] * np.uint32(0x85EBCA77) + data[here + 2] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    new = np.concatenate([[True], np.diff(here) > 1])
    firsts = np.searchsorted(here, edges)
    new[firsts[:-1][firsts[:-1] < len(here)]] = True
    words = np.flatnonzero(new[: len(here)])
    return codes, words, np.searchsorted(words, firsts)


class LanguageModel:
    """Log-probabilities of letter trigrams for each language."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        seen = counts / np.maximum(counts.sum(axis=0), 1)
        self.log_p = np.log((1 - EVEN_SHARE) * seen + EVEN_SHARE / len(counts)).astype(np.float32)

    def mixtures(self, raw: np.ndarray, bounds: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Shares of the selected languages in each text (rows of 0 for texts without letters)."""
        shares = np.zeros((len(bounds) - 1, len(self.languages)))
        codes, words, firsts = _trigrams(raw, bounds, table)
        texts = np.flatnonzero(np.diff(firsts))
        if not len(texts):
            return shares
        log_word = np.add.reduceat(self.log_p[codes], words, axis=0)
        starts, counts = firsts[:-1][texts], np.diff(firsts)[texts]
        single = np.add.reduceat(log_word, starts, axis=0, dtype=np.float64)
        best = single.argmax(axis=1)
        top = log_word.max(axis=1, keepdims=True)
        likelihood = np.exp(log_word - top)
        base = np.add.reduceat(top[:, 0], starts, dtype=np.float64)
        penalty = PENALTY * np.log2(counts + 1)
        full, gain = self._maximise(likelihood, starts, counts, np.ones((len(texts), len(self.languages))))
        chosen = np.zeros_like(full)
        chosen[np.arange(len(texts)), best] = 1
        score = single[np.arange(len(texts)), best]
        # Only texts that all languages together explain better than one may need several.
        open_ = np.flatnonzero(base + gain - score > penalty)
        order = np.argsort(-full, axis=1)
        for size in range(2, len(self.languages) + 1):
            if not len(open_):
                break
            allowed = np.zeros((len(open_), len(self.languages)))
            np.put_along_axis(allowed, order[open_, :size], 1, axis=1)
            own = np.concatenate([np.arange(s, s + n) for s, n in zip(starts[open_], counts[open_])])
            cuts = np.concatenate([[0], np.cumsum(counts[open_])[:-1]])
            part, gain = self._maximise(likelihood[own], cuts, counts[open_], allowed)
            value = base[open_] + gain - penalty[open_] * (size - 1)
            better = value > score[open_]
            open_, part = open_[better], part[better]
            chosen[open_], score[open_] = part, value[better]
        shares[texts] = chosen
        return shares

    @staticmethod
    def _maximise(likelihood, starts, counts, allowed) -> tuple[np.ndarray, np.ndarray]:
        """Shares of the allowed languages after some steps, and the log-likelihood with them."""
        share = allowed / allowed.sum(axis=1, keepdims=True)
        for _ in range(STEPS):
            part = likelihood * np.repeat(share, counts, axis=0).astype(np.float32)
            total = np.maximum(part.sum(axis=1, keepdims=True), np.float32(1e-30))
            share = np.add.reduceat(part / total, starts, axis=0, dtype=np.float64) / counts[:, None]
        return share, np.add.reduceat(np.log(total[:, 0]), starts, dtype=np.float64)


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count letter trigrams over all ``docs`` with a language; null texts and languages are ignored.

    Every language that has a text with letters is learned, repeated rows
    counting each time.  The model holds ``BUCKETS`` numbers for each.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = letters_only()
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = np.array(batch.column(0).to_pylist(), dtype=object)
            for lang in set(languages):
                raw, offsets = string_bytes(batch.column(1).filter(pa.array(languages == lang)))
                own = totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for low, high in passes(offsets):
                    own += np.bincount(_trigrams(raw, offsets[low : high + 1], table)[0], minlength=BUCKETS)
        for lang, own in totals.items():
            at = np.flatnonzero(own)
            yield pa.record_batch([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(own[at])], names=["lang", "bucket", "n"])

    rows = docs.filter(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(lang_col, text_col)
    counted = rows.transform(map_batches, count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    known = sorted(set(table.lang))
    counts = np.zeros((BUCKETS, len(known)))
    counts[table.bucket, np.searchsorted(known, table.lang) if known else []] = table.n
    return LanguageModel(known, counts)


def detect_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of each text: ``id_col``, ``lang_pred``, ``score``, ``languages`` and ``shares``.

    Every word comes from one language.  Expectation-maximisation finds the
    shares that make the text most likely; a further language is accepted
    only if it adds more to the log-likelihood than a penalty that grows
    with the text.  ``lang_pred`` has the largest share, ``score``; of equal
    ones the first by name.  Texts of any length are read whole, and repeated
    rows get equal results.  A text
    that is null or has no letter is ``und`` with score 0, as are all texts
    if the model knows no language.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = shared.value, letters_only()
        for batch in batches:
            raw, offsets = string_bytes(batch.column(1))
            parts = [known.mixtures(raw, offsets[low : high + 1], table) for low, high in passes(offsets)] if known.languages else []
            names, scores, sets, shares = [], [], [], []
            letters = (any(map(str.isalpha, text)) for text in batch.column(1).fill_null("").to_pylist())
            mixtures = np.concatenate(parts) if parts else np.zeros((batch.num_rows, 0))
            for has_letter, share in zip(letters, mixtures):
                order = [i for i in np.argsort(-share, kind="stable") if share[i] > 0] if has_letter else []
                sets.append([known.languages[i] for i in order] or ["und"])
                shares.append([min(1.0, float(share[i])) for i in order] or [0.0])
                names.append(sets[-1][0])
                scores.append(shares[-1][0])
            yield pa.record_batch([batch.column(0), pa.array(names), pa.array(scores), pa.array(sets), pa.array(shares)], names=columns)

    columns = [id_col, "lang_pred", "score", "languages", "shares"]
    return docs.select(id_col, text_col).transform(map_batches, run, f"{id_col} {id_type}, lang_pred string, score double, languages array<string>, shares array<double>")


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, by their id, on which models are judged and never trained."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The languages of all documents, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    found = detect_languages(docs, train(docs.filter(~held_out())))
    return found.withColumn("held_out", held_out())
