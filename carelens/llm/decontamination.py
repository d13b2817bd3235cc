"""Find benchmark items inside training documents, and remove such documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shingles import Words, hash_words, letter_classes, mix, passes, shingle_hashes, string_bytes
from carelens.llm.similarity_join import token_set
from carelens.llm.tables import map_batches, partitions_for, without, written
from carelens.sources.tables import read_table

SHINGLE_WORDS = 5
#: A document contains an item that shares at least this many percent of its shingles.
CONTAINED_PERCENT = 80
#: Hash functions of a signature.  A window with a contained item shares one of their minima
#: with it with a probability of at least 0.19 each, so fewer than 2 in a million are missed.
FUNCTIONS = 64
#: Items of up to so many shingles are looked up by their hashes; above, each size class is twice as large.
LEAST_CLASS = 8
#: Items searched for in one pass over the documents; their signatures (about 2 KB each) go to every task.
ITEMS_PER_PASS = 60_000

#: Beyond ASCII, what separates words: all but letters, marks and digits.
SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{Nd}]+"

_FACTORS = mix(np.arange(1, FUNCTIONS + 1, dtype=np.uint64)) | np.uint64(1)


def _plain(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space where a character beyond ASCII separates words."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), SEPARATORS, " ")


class ShortItems:
    """Hashes of short items, so many of each that a text with the item has one of them."""

    def __init__(self, items: np.ndarray, sets: list[np.ndarray], percent: int):
        keys = [sets[i][: len(sets[i]) - -(-percent * len(sets[i]) // 100) + 1] for i in items]
        every = np.concatenate(keys)
        order = np.argsort(every, kind="stable")
        self.keys, self.items = every[order], np.repeat(items, [len(k) for k in keys])[order]
        self.marks = np.zeros(1 << 20, dtype=bool)
        self.marks[self.keys >> np.uint64(44)] = True

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share one of the item's hashes."""
        at = np.flatnonzero(self.marks[hashes >> np.uint64(44)])
        low, high = (np.searchsorted(self.keys, hashes[at], side) for side in ("left", "right"))
        hit = high > low
        texts = np.searchsorted(bounds, at[hit], "right") - 1
        return {(t, int(i)) for t, a, b in zip(texts.tolist(), low[hit], high[hit]) for i in self.items[a:b]}


class ItemIndex:
    """Benchmark items: short ones by their hashes, others by MinHash signatures for each size class.

    ``words`` is the length of an item's runs of words.
    """

    def __init__(self, ids: list[int], words: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.sets = ids, sets
        sizes = np.array([len(s) for s in sets])
        short = sizes <= LEAST_CLASS
        self.short = {int(w): ShortItems(np.flatnonzero(short & (words == w)), sets, percent) for w in np.unique(words[short])}
        classes = (2 ** np.ceil(np.log2(sizes))).astype(np.int64)
        self.classes = []
        for size in np.unique(classes[~short]):
            items = np.flatnonzero((classes == size) & ~short).astype(np.int32)
            signatures = np.array([[(sets[i] * f).min() for i in items] for f in _FACTORS])
            order = np.argsort(signatures, axis=1)
            marks = np.zeros((FUNCTIONS, 1 << 16), dtype=bool)
            np.put_along_axis(marks, (signatures >> np.uint64(48)).astype(np.int64), True, axis=1)
            self.classes.append((int(size), np.take_along_axis(signatures, order, axis=1), items[order], marks))

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> set[tuple[int, int]]:
        """Pairs of text and item that share a minimum in some window.

        A text is cut into blocks as long as the class's largest items, so an
        item lies within a window of two neighbours, whose minimum is that of
        one of them.
        """
        counts = np.diff(bounds)
        texts = np.flatnonzero(counts)
        if not len(texts) or not self.classes:
            return set()
        blocks = -(-counts[texts] // LEAST_CLASS)
        first = np.concatenate([[0], np.cumsum(blocks)])
        owner = np.repeat(np.arange(len(texts)), blocks)
        inside = (np.arange(first[-1]) - first[owner]) * LEAST_CLASS
        last = bounds[texts + 1][owner] - 1
        rows = hashes[np.minimum(bounds[texts][owner] + inside + np.arange(LEAST_CLASS)[:, None], last)]
        layout = []
        for size, signatures, items, marks in self.classes:
            step = size // LEAST_CLASS
            starts = np.flatnonzero((np.arange(first[-1]) - first[owner]) % step == 0)
            layout.append((starts, owner[starts], signatures, items, marks))
        found = set()
        for k, factor in enumerate(_FACTORS):
            least = (rows * factor).min(axis=0)
            for starts, text, signatures, items, marks in layout:
                block = np.minimum.reduceat(least, starts)
                at = np.flatnonzero(marks[k][(block >> np.uint64(48)).astype(np.int64)])
                for value, i in zip(block[at], at.tolist()):
                    low, high = np.searchsorted(signatures[k], value, "left"), np.searchsorted(signatures[k], value, "right")
                    found.update((int(texts[text[i]]), int(item)) for item in items[k][low:high])
        return found


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, percent: int = CONTAINED_PERCENT, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Which documents contain which benchmark items (``item_id``, ``text``).

    An item is contained when the document holds at least ``percent`` % of
    the item's distinct runs of five words, whatever their case and
    punctuation.  An item of fewer words is one run, so all its words must
    follow each other somewhere.  Returns ``id_col``, ``item_id``,
    ``n_shingles`` of the item and ``contained``, the share found.  Null texts
    hold nothing, and long ones are searched to their end.  Items without
    words or without an id are never found.  Repeated items are found once
    each, and repeated documents each time.
    """
    spark = docs.sparkSession
    classes = letter_classes()

    def item_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw, offsets = string_bytes(_plain(batch.column(1)))
            sets, lengths = [], []
            for low, high in passes(offsets):
                words = hash_words(raw, offsets[low : high + 1], classes)
                for item, count in enumerate(np.diff(words.bounds).tolist()):
                    own = Words(words.hashes[words.bounds[item] : words.bounds[item + 1]], *[np.zeros(0, np.int64)] * 2, np.array([0, count]))
                    lengths.append(min(count, SHINGLE_WORDS))
                    sets.append(token_set(shingle_hashes(own, lengths[-1], short_texts=False)[0]).tobytes() if count else b"")
            yield pa.record_batch([batch.column(0), pa.array(lengths, pa.int32()), pa.array(sets, pa.binary())], names=["item_id", "words", "tokens"])

    items = benchmark.filter("item_id is not null").select(F.col("item_id").cast("long"), "text").transform(map_batches, item_sets, "item_id long, words int, tokens binary")
    items = written(items.filter(F.length("tokens") > 0).distinct(), "benchmark-items")
    turns = partitions_for(items.count(), ITEMS_PER_PASS)
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, item_id long, n_shingles long, contained double"
    found = spark.createDataFrame([], schema)
    for turn in range(turns):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn).collect()
        if rows:
            index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], np.array([r.words for r in rows]), [np.frombuffer(r.tokens, np.uint64) for r in rows], percent))
            found = found.unionByName(docs.select(id_col, text_col).transform(map_batches, _search(index, classes, percent), schema))
    return found


def _search(index, classes: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: ItemIndex = index.value
        for batch in batches:
            hits = []
            raw, offsets = string_bytes(_plain(batch.column(1)))
            for low, high in passes(offsets):
                words = hash_words(raw, offsets[low : high + 1], classes)
                for size in {SHINGLE_WORDS, *known.short}:
                    hashes, bounds = shingle_hashes(words, size, short_texts=False)
                    found = known.short[size].candidates(hashes, bounds) if size in known.short else set()
                    if size == SHINGLE_WORDS:
                        found |= known.candidates(hashes, bounds)
                    last, tokens = None, None
                    for text, item in sorted(found):
                        if text != last:
                            last, tokens = text, token_set(hashes[bounds[text] : bounds[text + 1]])
                        wanted = known.sets[item]
                        at = np.minimum(np.searchsorted(tokens, wanted), len(tokens) - 1)
                        shared = int((tokens[at] == wanted).sum())
                        if 100 * shared >= percent * len(wanted):
                            hits.append((low + text, known.ids[item], len(wanted), shared / len(wanted)))
            rows, *columns = zip(*hits) if hits else ((), (), (), ())
            types = pa.int64(), pa.int64(), pa.float64()
            yield pa.record_batch([batch.column(0).take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)], names=[batch.schema.names[0], "item_id", "n_shingles", "contained"])

    return run


def decontaminate(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; columns and other rows stay as they are."""
    found = contaminated_documents(docs, benchmark, id_col=id_col, text_col=text_col).select(id_col).distinct()
    return without(docs, id_col, written(found, "contaminated"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the share of each item found."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
