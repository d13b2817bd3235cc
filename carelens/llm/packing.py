"""Tokenise documents and pack them into training sequences of fixed length."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.shingles import Words, hash_words, passes, string_bytes
from carelens.llm.tables import map_batches, partitions_for, unused_names, written
from carelens.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
#: Pieces that one task packs at a time (about 50 bytes each).
PIECES_PER_TASK = 250_000
#: A bin with at most this share of its room free is left as it is.
CLOSED_GAP = 1 / 64
#: Words whose ids a worker keeps (about 150 bytes each) before it starts anew.
CACHED_WORDS = 600_000
#: Bytes of text tokenised together.
BYTES_PER_PASS = 1 << 20

#: Plain words that the model gets in one text.
WORDS_PER_RUN = 128


class WordTokenizer:
    """Token ids of texts, word by word, for a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words in turn.  Words are
    told apart by their hashes, and only new ones are tokenised: those of
    plain Latin letters, perhaps with a full stop or comma, by the
    tokenizer's own model in long runs, all others by its full pipeline.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._full = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        vocabulary = parts["model"]["vocab"]
        suffix = parts["model"].get("end_of_word_suffix")
        self._has_ends = bool(suffix)
        parts.update(normalizer=None, added_tokens=[], pre_tokenizer={"type": "WhitespaceSplit"})
        self._words_only = Tokenizer.from_str(json.dumps(parts))
        self._last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self._last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        # The model spells bytes with printable characters; others are moved past 255, in order.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        moved = [b for b in range(256) if b not in printable]
        self._spelling = np.arange(256, dtype="<u4")
        self._spelling[moved] = 256 + np.arange(len(moved))
        self._spelling[0x20] = 0x20
        # Words end at spaces and newlines; a zero byte is part of a word.
        self._classes = np.arange(256, dtype=np.uint8)
        self._classes[[0, 0x20, 0x0A]] = 0xFF, 0, 0
        self._forget()

    def _forget(self) -> None:
        self._known: dict[int, int] = {}
        self._first, self._count, self._ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain_ids(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of Latin letters, one after another, and how many each has.

        A full stop or comma at the end (``signs``) is passed on as a word of its own.
        """
        parts = 1 + signs
        first = np.cumsum(parts) - parts
        low, high = np.repeat(starts, parts), np.repeat(ends - signs, parts)
        low[(first + 1)[signs == 1]], high[(first + 1)[signs == 1]] = (ends - 1)[signs == 1], ends[signs == 1]
        lengths = high - low + 1  # and a space
        cuts = np.concatenate([[0], np.cumsum(lengths)])
        text = data[np.repeat(low - cuts[:-1], lengths) + np.arange(cuts[-1])]
        text[cuts[1:] - 1] = 0x20
        runs = cuts[[*range(0, len(low), WORDS_PER_RUN), len(low)]].tolist()
        text = self._spelling[text]
        spelled = [text[a:b].tobytes().decode("utf-32-le") for a, b in zip(runs[:-1], runs[1:])]
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in self._words_only.encode_batch_fast(spelled, add_special_tokens=False)])
        stops = np.concatenate([[0], np.flatnonzero(self._last[ids]) + 1])
        return ids, stops[first + parts] - stops[first]

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """An order of the words ``data[start:end]``, and in it their ids and how many each has."""
        before = np.concatenate([[0], data[:-1]])
        accent = (before == 0xC3) & (data >= 0x80) & (data <= 0xBF) & (data != 0x97) & (data != 0xB7)
        lower = data + 0x20 * (((data >= 0x41) & (data <= 0x5A)) | (accent & (data <= 0x9E))).astype(np.uint8)
        letter = ((lower >= 0x61) & (lower <= 0x7A)) | (data == 0xC3) | accent
        strange = np.concatenate([[0], np.cumsum(~letter)])
        last = data[ends - 1]
        signs = (((last == 0x2E) | (last == 0x2C)) & (ends - starts > 1)).astype(np.int64)
        plain = (strange[ends - signs] == strange[starts]) & self._has_ends
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        ids, counts = [], []
        if plain.any():
            found, each = self._plain_ids(np.append(lower, np.uint8(0x20)), starts[plain], ends[plain], signs[plain])
            ids.append(found)
            counts.append(each)
        if not plain.all():
            words = [data[a:b].tobytes().decode() for a, b in zip(starts[~plain].tolist(), ends[~plain].tolist())]
            others = [e.ids for e in self._full.encode_batch_fast(words, add_special_tokens=False)]
            ids += [np.array(x, np.uint32) for x in others]
            counts.append(np.array([len(x) for x in others], np.int64))
        return order, np.concatenate(ids), np.concatenate(counts)

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit numbers; null counts as empty."""
        raw, offsets = string_bytes(column)
        for low, high in passes(offsets, BYTES_PER_PASS):
            words = hash_words(raw, offsets[low : high + 1], self._classes)
            hashes, example, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            rows = self._rows(raw, words, hashes.tolist(), example)
            first, count = self._first[rows][which], self._count[rows][which]
            ends = np.concatenate([[0], np.cumsum(count)])
            ids = self._ids[np.repeat(first - ends[:-1], count) + np.arange(ends[-1])].astype("<u4", copy=False)
            bounds = ends[words.bounds].tolist()
            for a, b in zip(bounds[:-1], bounds[1:]):
                yield ids[a:b].tobytes()

    def _rows(self, raw: np.ndarray, words: Words, hashes: list[int], example: np.ndarray) -> np.ndarray:
        """Where the ids of each distinct word lie, after learning the new ones."""
        rows = np.array([self._known.get(h, -1) for h in hashes], np.int64)
        new = np.flatnonzero(rows < 0)
        if len(self._known) + len(new) > CACHED_WORDS:
            self._forget()
            new = np.arange(len(hashes))
        if len(new):
            at = example[new]
            low = int(words.starts[0])
            order, ids, counts = self._encode(raw[low : int(words.ends[-1])], words.starts[at] - low, words.ends[at] - low)
            rows[new[order]] = len(self._known) + np.arange(len(new))
            self._known.update((hashes[i], row) for i, row in zip(new.tolist(), rows[new].tolist()))
            self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(counts) - counts])
            self._count = np.concatenate([self._count, counts])
            self._ids = np.concatenate([self._ids, ids])
        return rows


_tokenizers: dict[int, WordTokenizer] = {}


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """Tokenise each text, close it with ``end_id`` and cut it into pieces of at most ``capacity`` ids.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids_crc32``,
    and with ``with_ids`` also ``ids``, the little-endian 32-bit ids.
    A null or empty text still has its end id.  Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    names = [id_col, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _tokenizers:
            _tokenizers[key] = WordTokenizer(definition.value)
        for batch in batches:
            rows, pieces, starts, lengths, sums, ids = [], [], [], [], [], []
            for row, data in enumerate(_tokenizers[key].encode(batch.column(1))):
                data += end
                for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums))]
            yield pa.RecordBatch.from_arrays([*columns, *[pa.array(ids, pa.binary())] * with_ids], names=names)

    return docs.select(id_col, text_col).transform(map_batches, run, schema)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each item, longest first, each into the fullest bin that has room; and each bin's free room."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free
    for item, size in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            bin_ = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, bin_ = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = bin_, capacity - room
        left = room - size
        free[bin_] = left
        if left:
            by_room[left].append(bin_)
            rooms |= 1 << left
    return bins, offsets, np.array(free, np.int64)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that any packing needs, from dual feasible functions.

    For each threshold e up to half the capacity, items longer than
    capacity - e count as full bins, items shorter than e as nothing and
    others as they are; the largest total over all e is the bound.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    e = np.arange(capacity // 2 + 1)
    below = np.where(e > 0, total[np.maximum(e - 1, 0)], 0)
    weight = (number[-1] - number[capacity - e]) * capacity + total[capacity - e] - below
    return int(-(-weight.max() // capacity))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give each row of ``pieces`` (with its ``length``) a ``sequence_id`` and ``offset``.

    Every task packs its rows best fit decreasing and compares its number
    of bins with a lower bound.  Where the bound is met, only the emptiest
    bin goes on; otherwise all bins with a noticeable gap do.  These bins'
    documents are dealt out again together, to fewer tasks, and packed anew,
    until one task has met the bound or a turn saves no bin.  A new packing
    is taken only if it needs fewer bins.  All other columns are kept;
    columns of those two names are replaced.  Rows longer than ``capacity``
    or of no length raise.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keys = [c for c, t in pieces.dtypes if t != "binary"]
    bin_, at, open_ = unused_names(pieces, "bin", "at", "open")
    first = F.xxhash64(*keys, F.monotonically_increasing_id())
    waiting, placed = written(pieces.withColumns({bin_: first, at: F.lit(0).cast("long"), open_: F.lit(True)}), "packing-pieces"), []
    columns, schema = waiting.columns, waiting.schema
    rows = bins_before = waiting.count()
    turn = 0
    while rows:
        tasks = partitions_for(rows, PIECES_PER_TASK)

        def run(batches: Iterator[pa.RecordBatch], turn: int = turn) -> Iterator[pa.RecordBatch]:
            batches = [b for b in batches if b.num_rows]
            if not batches:
                return
            table = pa.Table.from_batches(batches)
            lengths = table["length"].to_numpy()
            if lengths.min() < 1 or lengths.max() > capacity:
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            before = table[bin_].to_numpy()
            bins, offsets, free = best_fit_decreasing(lengths, capacity)
            names = ((turn + 1) << 52) + (TaskContext.get().partitionId() << 20) + bins
            if turn and len(free) >= len(np.unique(before)):
                names, offsets = before, table[at].to_numpy()
                free_of = capacity - np.bincount(np.unique(before, return_inverse=True)[1], lengths)
                bins, free = np.unique(before, return_inverse=True)[1], free_of
            met = len(free) == fewest_bins(lengths, capacity)
            again = bins == int(free.argmax()) if met else free[bins] > capacity * CLOSED_GAP
            done = {bin_: pa.array(names), at: pa.array(offsets), open_: pa.array(again)}
            yield from pa.table([done.get(c, table[c]) for c in columns], names=columns).to_batches(max_chunksize=50_000)

        # Sorted rows make a repeated task give the same packing.
        dealt = waiting.repartition(tasks, bin_).sortWithinPartitions(bin_, *keys)
        packed = written(dealt.transform(map_batches, run, schema), "packing-turn")
        placed.append(packed.filter(~F.col(open_)))
        waiting = packed.filter(F.col(open_))
        bins, rows, still_open = packed.agg(F.count_distinct(bin_), F.count_if(F.col(open_)), F.count_distinct(F.when(F.col(open_), F.col(bin_)))).first()
        if bins == bins_before or (tasks == 1 and turn):
            break
        bins_before, turn = still_open, turn + 1
    out = reduce(DataFrame.unionByName, placed, waiting)
    return out.withColumnsRenamed({bin_: "sequence_id", at: "offset"}).drop(open_)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents, tokenised and packed into training sequences: where each piece lies."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack(token_pieces(read_table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json"))
