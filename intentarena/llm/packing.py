"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best fit: each task keeps a fixed number of sequences
open and puts every piece into the fullest one that still has room. Open
sequences are found by a bitset with one bit per amount of free space; when
there are too many, the fullest is closed. A task needs no other task's rows,
so packing adds no shuffle to the scan.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The split pattern of the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROWS_AT_ONCE = 256
# tiktoken overflows its stack on runs of white space some times longer than this.
LONG_SPACE = 100_000


class OpenSequences:
    """The sequences of one task that still have room."""

    def __init__(self, length: int, limit: int, first_id: int):
        self.length, self.limit, self.next_id = length, limit, first_id
        self.free_sizes, self.open = 0, 0
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def _take(self, free: int) -> int:
        sequence = self.by_free[free].pop()
        self.open -= 1
        if not self.by_free[free]:
            self.free_sizes &= ~(1 << free)
        return sequence

    def place(self, n: int) -> tuple[int, int]:
        """The sequence and offset for a piece of ``n`` tokens."""
        roomy = self.free_sizes >> n
        if roomy:
            free = n + (roomy & -roomy).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.next_id
            self.next_id += 1
        if free > n:
            self.by_free[free - n].append(sequence)
            self.free_sizes |= 1 << (free - n)
            self.open += 1
            if self.open > self.limit:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
        return sequence, self.length - free


def load_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from texts to the token ids that ``tokenizers`` gives them.

    tiktoken is faster and encodes most texts. Those with a special token's
    string or a very long run of white space go to ``tokenizers`` itself, which
    reads the JSON file of the same name beside the rank file.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(vocabulary, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(os.path.splitext(vocabulary)[0] + ".json")
    special = [token.content for token in whole.get_added_tokens_decoder().values()]
    long_space = re.compile(rf"\s{{{LONG_SPACE}}}")

    def encode(text: str) -> list[int]:
        if any(s in text for s in special) or (len(text) >= LONG_SPACE and long_space.search(text)):
            return whole.encode(text, add_special_tokens=False).ids
        return fast.encode_ordinary(text)

    return encode


def pack_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = 2048, end_id: int = 0, open_sequences: int = 1024) -> DataFrame:
    """Tokenise ``docs`` and pack them into sequences of at most ``length`` tokens.

    Every document ends with ``end_id``; a null or empty text is that id alone.
    Only documents longer than a sequence are cut, into full pieces after a
    first one that holds the remainder. ``vocabulary`` is a rank file that all
    executors can open, with the tokenizer's JSON file beside it. Returns per piece: the key, ``piece`` (from 0), ``start``
    (tokens of its document before it), ``ids`` (little-endian unsigned 32-bit),
    ``sequence_id`` and ``offset``. Repeated rows are packed as often as they occur.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(vocabulary)
        task = TaskContext.get()
        sequences = OpenSequences(length, open_sequences, (task.partitionId() if task else 0) << 40)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(at, ROWS_AT_ONCE)
                pieces = []
                for row, value in enumerate(rows.column(1)):
                    ids = np.asarray(encode(value.as_py() or "") + [end_id], dtype="<u4")
                    first = len(ids) % length or length
                    starts = [0, *range(first, len(ids), length)]
                    pieces += [(row, n, s, ids[s:e]) for n, (s, e) in enumerate(zip(starts, [*starts[1:], len(ids)]))]
                pieces.sort(key=lambda p: -len(p[3]))  # the small ones fill what the large ones leave
                places = [sequences.place(len(p[3])) for p in pieces]
                keys = rows.column(0).take(pa.array([p[0] for p in pieces], pa.int32()))
                yield pa.record_batch(
                    [
                        keys,
                        pa.array([p[1] for p in pieces], pa.int32()),
                        pa.array([p[2] for p in pieces], pa.int64()),
                        pa.array([p[3].tobytes() for p in pieces], pa.binary()),
                        pa.array([p[0] for p in places], pa.int64()),
                        pa.array([p[1] for p in places], pa.int64()),
                    ],
                    names=["key", "piece", "start", "ids", "sequence_id", "offset"],
                )

    schema = T.StructType(
        [
            T.StructField("key", docs.schema[key].dataType),
            T.StructField("piece", T.IntegerType()),
            T.StructField("start", T.LongType()),
            T.StructField("ids", T.BinaryType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    packed = docs.select(F.col(key), F.col(text)).mapInArrow(pack, schema)
    return packed.withColumnRenamed("key", key)
