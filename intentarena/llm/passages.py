"""Removing lines, paragraphs or passages that occur before, by hashing them.

A unit's digest ignores case, punctuation and white space. Of units with the
same digest, the one with the smallest document id and offset stays and all
others are removed, with their places in the original text on record. Passages
that start or end within a line are found with sentences as units; a least number
of words then keeps short sentences that anyone might write.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intentarena.llm.tables import stored

LINE = re.compile(r"[^\n]+\n?")
PARAGRAPH = re.compile(r"(?m:^)(?:[^\S\n]*+\S[^\n]*+(?:\n|\Z))+")
SENTENCE = re.compile(r"[^\n.!?]*(?:[.!?]+|\n|$)")
WORD = re.compile(r"[^\W_]+")
# The same for ASCII: letters in lower case, all but letters and digits as spaces.
PLAIN = bytes(ord(chr(c).lower()) if chr(c).isalnum() and c < 128 else 32 for c in range(256))


def normalized_words(part: str) -> list[bytes]:
    """Words in lower case, parted by anything but letters and digits."""
    if part.isascii():
        return part.encode().translate(PLAIN).split()
    return " ".join(WORD.findall(part.lower())).encode("utf-8", "surrogatepass").split()


def units(text: str, unit: re.Pattern) -> list[tuple[int, int, int, int]]:
    """(start, end, words, digest) of each unit with words."""
    out = []
    for m in unit.finditer(text):
        words = normalized_words(m.group())
        if words:
            digest = xxhash.xxh3_64_intdigest(b" ".join(words))
            out.append((m.start(), m.end(), len(words), digest - (1 << 63)))
    return out


def repeated_runs(parts: list[tuple[int, int, int, int]], elsewhere: set[int], least: int) -> list[tuple[int, int, int]]:
    """(start, end, words) of consecutive repeated units that hold ``least`` words or more.

    A unit is repeated if its digest is in ``elsewhere`` or came before in the same text.
    """
    runs, run, seen = [], [], set(elsewhere)
    for unit in [*parts, None]:
        if unit and unit[3] in seen:
            run.append(unit)
            continue
        words = sum(u[2] for u in run)
        if run and words >= least:
            runs.append((run[0][0], run[-1][1], words))
        run = []
        if unit:
            seen.add(unit[3])
    return runs


def remove_repeats(docs: DataFrame, unit: re.Pattern = LINE, least_words: int = 1) -> DataFrame:
    """``docs`` (doc_id, text) without the lines, or other units, that an earlier place holds too.

    Repeated units stay where fewer than ``least_words`` words of them follow one another. Returns doc_id,
    text (what stays), removed (start and end of each removed run of
    units in the original text, in code points) and removed_words. Null and
    empty texts come back as they are. Rows that repeat a doc_id count as one
    document; rows without doc_id only lose what they repeat themselves.
    """

    def digests_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                rows = batch.slice(at, 512)
                found = [{(u[3], u[2]) for u in units(t.as_py() or "", unit)} for t in rows.column(1)]
                ids = np.repeat(np.asarray(rows.column(0)), [len(f) for f in found])
                digests, words = ([u[c] for f in found for u in f] for c in range(2))
                yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(digests, pa.int64()), pa.array(words, pa.int32())], names=["doc_id", "digest", "words"])

    # The number of words tells most texts apart whose digests are equal by chance.
    found = stored(docs.select("doc_id", "text").where("doc_id is not null").mapInArrow(digests_of, "doc_id long, digest long, words int"), "units")
    first = found.groupBy("digest", "words").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeats = found.join(first, ["digest", "words"]).where("doc_id > first").groupBy("doc_id").agg(F.collect_set("digest").alias("repeats"))

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed, counts = [], [], []
            for text, elsewhere in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                runs = repeated_runs(units(text, unit), set(elsewhere.as_py() or ()), least_words) if text else []
                kept = zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(text or "")])
                texts.append("".join(text[a:b] for a, b in kept) if runs else text)
                removed.append([{"start": a, "end": b} for a, b, _ in runs])
                counts.append(sum(r[2] for r in runs))
            spans = pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.record_batch([batch.column(0), pa.array(texts, pa.string()), spans, pa.array(counts, pa.int64())], names=["doc_id", "text", "removed", "removed_words"])

    marked = docs.select("doc_id", "text").join(repeats, "doc_id", "left")
    return marked.mapInArrow(without, "doc_id long, text string, removed array<struct<start:int,end:int>>, removed_words long")
