"""Text quality classifier: a linear support vector machine over Naive Bayes features."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.language_mixture import held_out
from carelens.llm.shingles import hash_words, mix, passes, string_bytes, whitespace_classes
from carelens.llm.tables import map_batches
from carelens.sources.tables import read_table

FEATURES = 1 << 18
#: Labelled documents that the classifier is fitted on; they are collected on the driver.
TRAINING_DOCUMENTS = 8_000
#: A text is accepted from this score on.
ACCEPTED = 0.3
EPOCHS = 10
COST = 1.0


def _looks() -> np.ndarray:
    """Byte table of bits: lower case, upper case, digit, other; what a word is made of."""
    table = np.full(256, 8, np.uint64)
    for b in range(256):
        if b >= 128 or chr(b).islower():
            table[b] = 1
        elif chr(b).isupper():
            table[b] = 2
        elif chr(b).isdigit():
            table[b] = 4
    return table


def text_features(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct features of each text: its words, and runs of up to three words' looks.

    A word's look is the kinds of characters in it, its last character if
    that is a sign, and whether it repeats the word before.
    """
    classes, looks = whitespace_classes(), _looks()
    raw, offsets = string_bytes(column)
    for low, high in passes(offsets):
        words = hash_words(raw, offsets[low : high + 1], classes)
        n = len(words.hashes)
        if n:
            spans = np.stack([words.starts, words.ends], axis=1).ravel()
            kinds = np.bitwise_or.reduceat(np.append(looks[raw[: words.ends[-1]]], np.uint64(0)), spans)[::2]
            last = raw[words.ends - 1]
            sign = np.where(looks[last] == 8, last, 0).astype(np.uint64)
            same = np.zeros(n, np.uint64)
            same[1:] = words.hashes[1:] == words.hashes[:-1]
            look = mix(kinds + (sign << np.uint64(8)) + (same << np.uint64(16)) + np.uint64(1 << 20))
            pairs, triples = look.copy(), look.copy()
            pairs[1:] = mix(look[1:] + look[:-1] * np.uint64(3))
            triples[2:] = mix(look[2:] + look[1:-1] * np.uint64(3) + look[:-2] * np.uint64(5))
            codes = (np.stack([words.hashes, look, pairs, triples], axis=1) % np.uint64(FEATURES)).astype(np.int32)
        for i in range(high - low):
            a, b = words.bounds[i], words.bounds[i + 1]
            if a == b:
                yield np.zeros(0, np.int32)
                continue
            own = codes[a:b].copy()
            own[0, 2:] = own[0, 1]  # runs do not reach into the text before
            own[1:2, 3] = own[1:2, 1]
            found = np.sort(own.ravel())
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]


class QualityModel:
    """Weights of a linear model over features scaled by their class log-count ratio."""

    def __init__(self, texts: list[np.ndarray], labels: np.ndarray):
        self.weights = np.zeros(FEATURES, np.float32)
        self.ratio = np.zeros(FEATURES, np.float32)
        self.bias = 0.0
        if not len(labels) or labels.min() == labels.max():
            self.bias = 0.0 if not len(labels) else float(2 * labels[0] - 1)
            return
        counts = [np.ones(FEATURES), np.ones(FEATURES)]
        for found, label in zip(texts, labels):
            counts[int(label)][found] += 1
        self.ratio = np.log((counts[1] / counts[1].sum()) / (counts[0] / counts[0].sum())).astype(np.float32)
        self._fit(texts, 2.0 * labels - 1)

    def _values(self, found: np.ndarray) -> np.ndarray:
        values = self.ratio[found]
        return values / max(float(np.sqrt(values @ values)), 1e-6)

    def _fit(self, texts: list[np.ndarray], sides: np.ndarray) -> None:
        """Dual coordinate descent on the hinge loss; the rarer class weighs as much as the other."""
        rows = [self._values(found) for found in texts]
        limit = COST * np.where(sides > 0, 0.5 / (sides > 0).mean(), 0.5 / (sides < 0).mean())
        alpha = np.zeros(len(texts))
        random = np.random.default_rng(0)
        for _ in range(EPOCHS):
            for i in random.permutation(len(texts)):
                found, values, side = texts[i], rows[i], sides[i]
                slope = side * (float(values @ self.weights[found]) + self.bias) - 1
                new = min(max(alpha[i] - slope / 2, 0.0), limit[i])  # values and the constant 1 have length 2 squared
                if new != alpha[i]:
                    step = (new - alpha[i]) * side
                    self.weights[found] += np.float32(step) * values
                    self.bias += step
                    alpha[i] = new

    def score(self, found: np.ndarray) -> float:
        margin = float(self._values(found) @ self.weights[found]) + self.bias
        return float(1 / (1 + np.exp(-2 * margin)))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on up to ``TRAINING_DOCUMENTS`` labelled documents, chosen by a hash of their ids.

    Rows without an id, text or label of 0 or 1 are ignored.  With labels of one
    kind only, every text gets that one; without any, a score of one half.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [f.tobytes() for f in text_features(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.binary())], names=["label", "features"])

    texts = docs.filter(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = texts.join(F.broadcast(sample), "id").orderBy("id").select("label", "text").transform(map_batches, run, "label int, features binary").collect()
    return QualityModel([np.frombuffer(r.features, np.int32) for r in rows], np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``ACCEPTED`` on).

    All rows and other columns stay; columns of those names are replaced.
    Null and empty texts get the score of a text without any feature.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop("score", "predicted")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([shared.value.score(f) for f in text_features(batch.column(at))])
            added = pa.array(scores, pa.float64()), pa.array((scores >= ACCEPTED).astype(np.int32))
            yield pa.record_batch([*batch.columns, *added], names=[*batch.schema.names, "score", "predicted"])

    from pyspark.sql import types as T

    schema = T.StructType([*docs.schema, T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])
    return docs.transform(map_batches, run, schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of all documents, learned from labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return score_quality(docs, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
