"""Packing tokenised documents into fixed-length training sequences.

Windows are filled online by the sum-of-squares rule: an array counts the
partly filled windows at each fill level, and a document goes to the level
that leaves the smallest sum of squared counts. That keeps windows of many
levels open, so later documents find one they fill exactly.
"""

from __future__ import annotations

import functools
import os
import struct
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from loglens.llm.text import batches, keyed_texts, word_bpe_file
from loglens.llm.token_counts import check_cuts_at_space
from loglens.sources.tables import read_table

OPEN_WINDOWS = 4096  # partly filled windows a task holds before it joins them
BATCH_IDS = 250_000
CACHED = 1_000_000  # distinct words whose ids a process remembers before it starts afresh
MARKS = b".,;:!?"
TOGETHER = 256  # texts held and encoded at once, and words in one text for the tokenizer


class WordIds(dict):
    """The token ids of words, as bytes, of ``most`` words at once."""

    def __init__(self, tokenizer_file: str, most: int = CACHED):
        self.most = most
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        vocabulary = self.tokenizer.get_vocab()
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.joins = bool(suffix)
        self.encode([b"one", b"1", *(bytes([m]) for m in MARKS), *(w + bytes([m]) for w in (b"one", b"1") for m in MARKS)])
        self.cuts_at_marks = all(self[w + bytes([m])] == self[w] + self[bytes([m])] for w in (b"one", b"1") for m in MARKS)

    def tokens(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, words: list[bytes]) -> None:
        """Words of letters are encoded many in one text, which is faster, and told
        apart by the tokens that end a word. If their number differs from that of
        the words, these are encoded one by one, like all others."""
        alone, joined = [], []
        for word in words:
            (joined if self.joins and word.decode().isalpha() else alone).append(word)
        groups = [joined[at:at + TOGETHER] for at in range(0, len(joined), TOGETHER)]
        for group, ids in zip(groups, self.tokens([b" ".join(g).decode() for g in groups])):
            ids = np.array(ids, "<i4")
            ends = (4 * np.flatnonzero(self.ends_word[ids]) + 4).tolist()
            if len(ends) == len(group) and ends[-1] == ids.nbytes:
                ids = ids.tobytes()
                self.update((word, ids[a:b]) for word, a, b in zip(group, [0, *ends], ends))
            else:
                alone += group
        for word, ids in zip(alone, self.tokens([w.decode() for w in alone])):
            self[word] = struct.pack(f"<{len(ids)}i", *ids)

    def unknown(self, words: set[bytes]) -> set[bytes]:
        """Looks each word up; ``words - self.keys()`` would walk the whole table."""
        return {word for word in words if word not in self}

    def learn(self, words: set[bytes]) -> None:
        """Add those of the words that are new. Words that differ only in the mark
        after them are encoded once if the tokenizer cuts there."""
        new = self.unknown(words)
        if len(self) + len(new) > self.most:
            self.clear()
            new = words
        marked = {}
        if self.cuts_at_marks:
            for word in new:
                core = word.rstrip(MARKS)
                if len(core) == len(word) - 1 and core[-1:].isalnum():
                    marked[word] = core
        parts = (new - marked.keys()).union(marked.values(), (word[-1:] for word in marked))
        self.encode(list(self.unknown(parts)))
        for word, core in marked.items():
            self[word] = self[core] + self[word[-1:]]


@functools.lru_cache(maxsize=1)
def word_ids(tokenizer_file: str, most: int = CACHED) -> WordIds:
    """One table a process: the tasks that run in it one after the other share it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
    return WordIds(tokenizer_file, most)


class Windows:
    """Partly filled windows by fill level. A piece is ``(doc_id, start,
    doc_tokens, ids)``, a window a list of pieces."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.at: list[list] = [[] for _ in range(capacity + 1)]
        self.open = 0

    def best_level(self, size: int) -> int:
        """The fill level (0: a new window) whose choice adds least to the sum
        of squared counts; of equals, the fullest."""
        before = self.counts[: self.capacity - size + 1]
        # A window leaves one level and joins another, each with its square;
        # new windows leave none and filled windows join none.
        change = 2 * (self.counts[size:] - before) + 2
        change[0] -= 1
        change[-1] -= 1
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return len(change) - 1 - int(np.argmin(change[::-1]))

    def place(self, piece) -> list | None:
        """Put a piece in a window; returns the window if that fills it."""
        level = self.best_level(len(piece[3]))
        window = []
        if level:
            window = self.at[level].pop()
            self.counts[level] -= 1
            self.open -= 1
        window.append(piece)
        level += len(piece[3])
        if level == self.capacity:
            return window
        self.at[level].append(window)
        self.counts[level] += 1
        self.open += 1
        return None

    def join(self) -> list[list]:
        """Empty all open windows into full ones, cutting pieces where a window
        ends. The rest goes to windows whose lengths are powers of two, so that
        none needs padding."""
        pieces = [p for level in reversed(self.at) for window in level for p in window]
        left = sum(len(p[3]) for p in pieces)
        self.__init__(self.capacity)
        done, window, room = [], [], 0
        for doc_id, start, doc_tokens, ids in pieces:
            while len(ids):
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                    left -= room
                    done.append(window := [])
                part = ids[:room]
                window.append((doc_id, start, doc_tokens, part))
                room -= len(part)
                start += len(part)
                ids = ids[len(part):]
        return done


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text", known_words: int = CACHED) -> DataFrame:
    """Pieces of documents in sequences of at most ``capacity`` token ids:
    ``(doc_id, start, ids, doc_tokens, sequence_id, offset)``.

    Every document, a null or empty text too, ends with ``end_id``. Full
    windows are cut off long documents first, the rest is packed whole.
    ``start`` counts the document's ids before the piece, ``offset`` the
    sequence's. Each task packs the rows it reads, so nothing is shuffled and
    a lost task packs its rows again in the same way. Repeated rows are packed
    as often as they occur; an empty table gives no rows.

    A process remembers the ids of ``known_words`` distinct words, nearly 200 MB
    for a million. With fewer it encodes rare words again more often.
    """
    check_cuts_at_space(tokenizer_file)
    rows = keyed_texts(docs, id_col, text_col)
    id_type = rows.schema["doc_id"].dataType.simpleString()

    def pack(stream):
        encoded = word_ids(tokenizer_file, known_words)
        end = np.array([end_id], "<i4").tobytes()
        windows, full, waiting = Windows(capacity), [], 0
        sequence = TaskContext.get().partitionId() << 33
        arrow_id = None

        def batch():
            nonlocal sequence, full, waiting
            pieces, places = [], []
            for window in full:
                offset = 0
                for piece in window:
                    pieces.append(piece)
                    places.append((sequence, offset))
                    offset += len(piece[3])
                sequence += 1
            full, waiting = [], 0
            doc_ids, starts, totals, ids = zip(*pieces)
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            numbers, offsets = zip(*places)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, arrow_id), pa.array(starts, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids))),
                 pa.array(totals, pa.int64()), pa.array(numbers, pa.int64()),
                 pa.array(offsets, pa.int64())],
                ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for doc_ids, texts in batches(stream, TOGETHER):
            arrow_id = doc_ids.type
            split = [t.split() for t in texts]
            encoded.learn(set(chain.from_iterable(split)))
            for doc_id, words in zip(doc_ids.to_pylist(), split):
                ids = np.frombuffer(b"".join(map(encoded.__getitem__, words)) + end, "<i4")
                tail = len(ids) - len(ids) % capacity
                full += [[(doc_id, at, len(ids), ids[at:at + capacity])]
                         for at in range(0, tail, capacity)]
                waiting += tail
                if tail < len(ids):
                    window = windows.place((doc_id, tail, len(ids), ids[tail:].copy()))
                    if window:
                        full.append(window)
                        waiting += capacity
                if windows.open > OPEN_WINDOWS:
                    full += windows.join()
                if waiting >= BATCH_IDS:
                    yield batch()
        full += windows.join()
        if full:
            yield batch()

    return rows.mapInArrow(pack, f"doc_id {id_type}, start bigint, ids array<int>, "
                                 "doc_tokens bigint, sequence_id bigint, offset bigint")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Replace ``ids`` by its ``length`` and ``ids_crc32``, the unsigned CRC-32
    of the ids as little-endian unsigned 32-bit numbers."""
    kept = [f.name for f in pieces.schema if f.name != "ids"]

    def digest(stream):
        for batch in stream:
            ids = batch.column("ids")
            ends = ids.offsets.to_numpy()
            data = memoryview(ids.values.to_numpy().astype("<i4", copy=False)).cast("B")
            sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(np.diff(ends), pa.int64()),
                 pa.array(sums, pa.int64())], [*kept, "length", "ids_crc32"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema if f.name != "ids")
    return pieces.mapInArrow(digest, f"{types}, length bigint, ids_crc32 bigint")


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with
    checksums of its token ids."""
    return with_checksums(pack_documents(read_table(spark, tables_dir, "documents"), word_bpe_file()))
