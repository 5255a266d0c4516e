"""Removes passages that occur more than once in a corpus.

A window is a stretch of consecutive words of one text. Every word that lies in a
window whose words also start elsewhere, in the same text or another, is removed.

Windows meet in buckets. The minimiser of a window is the group of words inside it
with the smallest hash, so equal windows have equal minimisers. Neighbouring windows
mostly share theirs; they travel together as one packed string of words to the
minimiser's bucket, where the windows are cut out again and sorted, which puts equal
ones side by side. Three things keep the work small and even:

* Texts are told apart by a digest, so copies of a whole text are handled once.
* A minimiser found only once can't lead to a repeat, so its string never travels.
* The windows of a crowded minimiser travel one by one, as digests, to buckets of
  their own, equal ones of a text as one row. They are compared as a stream, which needs
  no memory however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.text_arrays import TextBlock, arrow_rows, blocks, mix, row_tuples, runs, slices

WINDOW = 35
GRAM = 10  # words of a minimiser
CROWDED = 500  # packed strings of one minimiser that are sorted together

_PLACE_BITS = np.uint64(30)


def text_key(text: str | Column) -> Column:
    """128 bits of the text's SHA-256; null for a null text."""
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[:len(x) - (width - span)], x[width - span:])


def super_kmers(block: TextBlock, window: int = WINDOW, gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """Stretches of windows that share a minimiser: text, first window, number of windows, minimiser."""
    starts, ends = runs(~block.is_space())
    if len(starts) < window:
        return (np.zeros(0, np.int64),) * 4
    owner = block.text_of(starts)
    word = block.hashes(starts, ends)
    grams = np.zeros(len(word) - gram + 1, np.uint64)
    for i in range(gram):
        grams = mix(grams + word[i:i + len(grams)])
    # The place fills the low bits, so the leftmost of equal groups counts as the smallest.
    ranked = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
    place = (_sliding_min(ranked, window - gram + 1) & np.uint64((1 << 30) - 1)).astype(np.int64)
    whole = np.flatnonzero(owner[:len(place)] == owner[window - 1:])
    place, text = place[whole], owner[whole]
    first = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(text, prepend=-1))
    length = np.diff(first, append=len(place))
    word_of_text = whole - np.searchsorted(owner, text)
    return text[first], word_of_text[first], length, grams[place[first]].view(np.int64)


def _find_super_kmers(texts: DataFrame, window: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            at = 0
            for block in blocks(batch.column(1).to_pylist()):
                text, start, n, minimiser = super_kmers(block, window, gram)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text + at)), pa.array(start.astype(np.int32)),
                     pa.array(n.astype(np.int32)), pa.array(minimiser)], names=["key", "start", "n", "minimiser"])
                at += len(block)

    return texts.mapInArrow(run, "key binary, start int, n int, minimiser long")


def _pack(texts: DataFrame, window: int) -> DataFrame:
    """The strings, or single windows, that travel to the buckets."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, text, _, found in row_tuples(batches):
            words = text.split()
            single: dict[bytes, list[int]] = {}
            for s in found:
                if not s["crowded"]:
                    yield s["minimiser"], False, b" ".join(words[s["start"]:s["start"] + s["n"] + window - 1]), key, [s["start"]]
                    continue
                for start in range(s["start"], s["start"] + s["n"]):
                    digest = blake2b(b" ".join(words[start:start + window]), digest_size=16).digest()
                    single.setdefault(digest, []).append(start)
            for digest, starts in single.items():
                yield int.from_bytes(digest[:8], "little", signed=True), True, digest, key, starts

    return texts.mapInArrow(arrow_rows(pack, _PACKED), "bucket long, single boolean, packed binary, key binary, starts array<int>")


_PACKED = pa.schema([("bucket", pa.int64()), ("single", pa.bool_()), ("packed", pa.binary()), ("key", pa.binary()),
                     ("starts", pa.list_(pa.int32()))])
_SPANS = pa.schema([("key", pa.binary()), ("start", pa.int32()), ("n", pa.int32())])
_KEPT = pa.schema([("key", pa.binary()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept", pa.string())])


def _cut(strings: Iterator[tuple], window: int) -> Iterator[tuple]:
    for _, _, packed, key, starts in strings:
        words = packed.split(b" ")
        for i in range(len(words) - window + 1):
            yield b" ".join(words[i:i + window]), key, [starts[0] + i]


def _repeated(windows: Iterator[tuple]) -> Iterator[tuple]:
    """Text and places of every window that occurs twice or more; equal windows come side by side."""
    for _, same in groupby(windows, key=itemgetter(0)):
        first, second = next(same), next(same, None)
        if second is not None or len(first[2]) > 1:
            yield first[1:]
        if second is not None:
            yield second[1:]
            for more in same:
                yield more[1:]


def _stretches(places: Iterator[tuple]) -> Iterator[tuple]:
    """Join consecutive places of a text: text, first place, number of places."""
    key, start, n = None, 0, 0
    for k, s in places:
        if k == key and s == start + n:
            n += 1
            continue
        if n:
            yield key, start, n
        key, start, n = k, s, 1
    if n:
        yield key, start, n


def _count_windows(packed: DataFrame, window: int) -> DataFrame:
    """Stretches of repeated windows, from the sorted contents of each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (_, single), strings in groupby(row_tuples(batches), key=itemgetter(0, 1)):
            if single:
                for key, starts in _repeated(s[2:] for s in strings):
                    yield from _stretches((key, start) for start in sorted(starts))
            else:
                yield from _stretches(sorted((key, starts[0]) for key, starts in _repeated(sorted(_cut(strings, window)))))

    return (packed.repartition("bucket").sortWithinPartitions("bucket", "single", "packed")
            .mapInArrow(arrow_rows(count, _SPANS), "key binary, start int, n int"))


def _remove(texts: DataFrame, window: int) -> DataFrame:
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, text, copies, spans in row_tuples(batches):
            words = text.split()
            if copies > 1 and len(words) >= window:
                yield key, len(words), len(words), ""
                continue
            keep = np.ones(len(words), bool)
            for s in spans or ():
                keep[s["start"]:s["start"] + s["n"] + window - 1] = False
            kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
            yield key, len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "replace")

    return texts.mapInArrow(arrow_rows(remove, _KEPT, 500), "key binary, n_words long, n_removed long, kept string")


def distinct_texts_kept(docs: DataFrame, text_col: str = "text", window: int = WINDOW, gram: int = GRAM,
                        crowded: int = CROWDED) -> DataFrame:
    """What stays of every distinct text: ``key`` (see ``text_key``), ``n_words``, ``n_removed``, ``kept``.

    Words are separated by spaces and the ASCII controls 9 to 13, and compared unchanged.
    ``kept`` joins the remaining words by one space. A text of fewer than ``window`` words
    stays whole. Null texts have no row.
    """
    # Every branch below reads all columns of this table and its key is never null, so that Spark shuffles the texts once.
    texts = (docs.select(F.col(text_col).alias("text")).where("text IS NOT NULL")
             .groupBy(F.coalesce(text_key("text"), F.lit(b"")).alias("key"))
             .agg(F.first("text").alias("text"), F.count("*").alias("copies")))
    strings = _find_super_kmers(texts, window, gram)
    # The counts get a key of their own: joined by the key they were grouped by, they would be counted and
    # joined in one stage, in which Spark doesn't split crowded minimisers over tasks.
    shared = (strings.groupBy("minimiser").agg(F.count("*").alias("times")).where("times > 1")
              .select(F.bitwise_not("minimiser").alias("counted"), "times"))
    wanted = (strings.join(shared, F.bitwise_not("minimiser") == F.col("counted"))
              .select("key", F.struct("start", "n", "minimiser", (F.col("times") > crowded).alias("crowded")).alias("string"))
              .groupBy("key").agg(F.collect_list("string").alias("strings")))
    binary = texts.withColumn("text", F.col("text").cast("binary"))
    packed = _pack(binary.join(wanted, "key").select("key", "text", "copies", "strings"), window)
    spans = (_count_windows(packed, window).groupBy("key")
             .agg(F.collect_list(F.struct("start", "n")).alias("spans")))
    return _remove(binary.join(spans, "key", "left").select("key", "text", "copies", "spans"), window)


def remove_repeats(docs: DataFrame, text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """``docs`` with repeated passages removed from ``text_col``.

    All rows and the other columns stay. Texts of which nothing is removed stay unchanged,
    as do null ones; the others have their remaining words joined by one space.
    """
    kept = (distinct_texts_kept(docs, text_col, window).where("n_removed > 0")
            .select(F.col("key").alias("__key"), F.col("kept").alias("__kept")))
    rows = docs.withColumn("__key", text_key(text_col)).join(kept, "__key", "left")
    new = F.coalesce("__kept", docs[text_col]).alias(text_col)
    return rows.select(*(new if c == text_col else docs[c] for c in docs.columns))
