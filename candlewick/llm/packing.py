"""Packing tokenised documents into full sequences by minimum bin slack.

Documents longer than a sequence are cut into full pieces and a rest. Which
pieces share a sequence depends on their lengths alone, and there are at most as
many lengths as a sequence has tokens. So only the count of pieces by length is
needed to plan: for one sequence after another, subset sums held in a bit set find
the fullest combination of the lengths still there, starting from the longest.
A combination is used as often as the counts allow. The plan then places the
pieces, ranked within their length, without moving the tokens.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from candlewick.llm.staging import stage
from candlewick.llm.text_arrays import TextBlock, blocks, slices

CACHED_WORDS = 2_000_000  # distinct words that a worker remembers


def _char_kinds() -> np.ndarray:
    """0 white space, 1 letter, 2 number, 3 other, 4 never split beside it (apostrophes, odd spaces,
    controls, all from U+0300)."""
    table = np.full(0x301, 4, np.uint8)
    for i in range(0x300):
        table[i] = {"L": 1, "N": 2, "C": 4, "Z": 4}.get(unicodedata.category(chr(i))[0], 3)
    table[[9, 10, 11, 12, 13, 32]] = 0
    table[[39, 0x130]] = 4  # the capital dotted I becomes a letter and a mark
    return table


_KINDS = _char_kinds()


class WordTokenizer:
    """Token ids of whole texts, with every distinct word tokenised once.

    The vocabulary must be one that never joins words across white space, nor a
    letter, number or mark with a neighbour of another kind (apostrophes aside),
    so that the ids of a text are those of its words, one after another.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends_word[[i for t, i in self.tokenizer.get_vocab().items() if t.endswith(suffix)]] = True
        self._clear()

    def _clear(self) -> None:
        # Known words by hash, in order, and where the ids of each lie in ``ids``.
        self.words = np.zeros(0, np.uint64)
        self.begins = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def _tokenise(self, words: list[str], single: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words and how many each has. Those that are ``single`` end with their only
        end-of-word token, so they share one call."""
        lengths = np.zeros(len(words), np.int64)
        together, alone = np.flatnonzero(single), np.flatnonzero(~single)
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join([words[i] for i in together])],
                                                        add_special_tokens=False)[0].ids, np.uint32)
        stops = np.flatnonzero(self.ends_word[ids]) + 1
        if len(stops) != len(together):
            return self._tokenise(words, np.zeros(len(words), bool))
        lengths[together] = np.diff(stops, prepend=0)
        rest = [e.ids for e in self.tokenizer.encode_batch_fast([words[i] for i in alone], add_special_tokens=False)]
        lengths[alone] = [len(x) for x in rest]
        out = np.zeros(lengths.sum(), np.uint32)
        out[np.repeat(single, lengths)] = ids
        if rest:
            out[np.repeat(~single, lengths)] = np.concatenate([np.array(x, np.uint32) for x in rest])
        return out, lengths

    def _learn(self, hashes: np.ndarray, words: list[str], single: np.ndarray) -> None:
        ids, lengths = self._tokenise(words, single)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used:self.used + len(ids)] = ids
        at = np.searchsorted(self.words, hashes)
        self.begins = np.insert(self.begins, at, self.used + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, at, lengths)
        self.words = np.insert(self.words, at, hashes)
        self.used += len(ids)

    def _block(self, block: TextBlock, texts: Sequence[str]) -> list[np.ndarray]:
        kinds = _KINDS[np.minimum(block.codes, 0x300)]
        cut = np.ones(len(kinds), bool)
        cut[1:] = (kinds[1:] != kinds[:-1]) & ((np.maximum(kinds[1:], kinds[:-1]) < 4) | (np.minimum(kinds[1:], kinds[:-1]) == 0))
        edges = np.append(np.flatnonzero(cut), len(kinds))
        full = kinds[edges[:-1]] > 0
        starts, ends = edges[:-1][full], edges[1:][full]
        if not len(starts):
            return [np.zeros(0, np.uint32) for _ in texts]
        hashes, first, inverse = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        if len(self.words) > CACHED_WORDS:
            self._clear()
        at = np.searchsorted(self.words, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.words)
        new[inside] = self.words[at[inside]] != hashes[inside]
        if new.any():
            own = first[new]
            kind = kinds[starts[own]]
            joined = np.concatenate(([0], np.cumsum(kinds == 4)))
            raw = block.codes.tobytes()
            self._learn(hashes[new], [raw[4 * a:4 * b].decode("utf-32-le", "surrogatepass")
                                      for a, b in zip(starts[own].tolist(), ends[own].tolist(), strict=True)],
                        ((kind == 1) | (kind == 3)) & (joined[ends[own]] == joined[starts[own]]))
            at = np.searchsorted(self.words, hashes)
        begins, lengths = self.begins[at][inverse], self.lengths[at][inverse]
        sums = np.concatenate(([0], np.cumsum(lengths)))
        ids = self.ids[np.repeat(begins - sums[:-1], lengths) + np.arange(sums[-1])]
        return np.split(ids, sums[np.searchsorted(starts, block.offsets[1:-1])])

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text; a null text has none."""
        at = 0
        for block in blocks(texts):
            own = [t or "" for t in texts[at:at + len(block)]]
            at += len(block)
            for text, ids in zip(own, self._block(block, own), strict=True):
                if any(s in text for s in self.special):
                    ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                yield ids


_tokenizers: dict[str, WordTokenizer] = {}  # a worker keeps what it has learnt for its later tasks


def tokenizer(path: str) -> WordTokenizer:
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def tokenised_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                     text_col: str = "text", id_col: str = "doc_id", with_ids: bool = False,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Each document's tokens, ended by ``end_id``, in pieces of at most ``capacity``.

    Returns ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked
    for, ``ids`` (little-endian 32-bit numbers), then the document's columns ``keep``.
    """
    fields = [docs.schema[id_col], T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
              T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
    fields += [T.StructField("ids", T.BinaryType())] * with_ids
    fields += [docs.schema[c] for c in keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        for batch in slices(batches):
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, own in enumerate(encoder.encode(batch.column(1).to_pylist())):
                own = np.append(own, np.uint32(end_id)).astype("<u4")
                for k, at in enumerate(range(0, len(own), capacity)):
                    part = own[at:at + capacity].tobytes()
                    rows.append(row)
                    piece.append(k)
                    start.append(at)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            own_row = pa.array(rows, pa.int64())
            columns = [batch.column(0).take(own_row), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            columns += [pa.array(ids, pa.binary())] * with_ids
            columns += [batch.column(i).take(own_row) for i in range(2, 2 + len(keep))]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select(docs[id_col], docs[text_col].alias("__text"), *(docs[c] for c in keep)).mapInArrow(run, T.StructType(fields))


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The fullest combination of lengths that holds the longest one: how often it takes each."""
    longest = max(counts)
    goal = capacity - longest
    taken = {longest: 1}
    reach = 1  # bit s: the lengths seen so far can sum to s
    mask = (1 << (goal + 1)) - 1
    steps: list[tuple[int, int]] = []  # (length, what was reachable before one more of it)
    for length in sorted((x for x in counts if x <= goal), reverse=True):
        for _ in range(min(counts[length] - (length == longest), goal // length)):
            more = (reach | reach << length) & mask
            if more == reach:
                break
            steps.append((length, reach))
            reach = more
        if reach >> goal & 1:
            break
    rest = reach.bit_length() - 1
    for length, before in reversed(steps):
        if not before >> rest & 1:
            taken[length] = taken.get(length, 0) + 1
            rest -= length
    return taken


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first rank, pieces, first sequence, pieces of it in a
    sequence, offset of the first). Pieces are ranked from 0 within their length."""
    left = {k: v for k, v in counts.items() if v}
    ranks = dict.fromkeys(left, 0)
    out, sequence = [], 0
    while left:
        taken = fullest(left, capacity)
        times = min(left[k] // n for k, n in taken.items())
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            out.append((length, ranks[length], n * times, sequence, n, offset))
            offset += n * length
            ranks[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return out


def _number(rows: DataFrame, by: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Replace ``__group`` by ``__rank``, the place of a row among those with equal ``by``, from 0 on.

    Rows are sorted by group, then ``order``. They are counted by group first, so that
    only the rows of a group are ever sorted in one task.
    """
    sizes = rows.groupBy(*by, "__group").agg(F.count("*").alias("__n"))
    before = W.partitionBy(*by).orderBy("__group").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.select(*by, "__group", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__first"))
    within = W.partitionBy(*by, "__group").orderBy(*order)
    return (rows.withColumn("__rank", F.row_number().over(within) - 1).join(firsts, [*by, "__group"])
            .withColumn("__rank", (F.col("__rank") + F.col("__first")).cast("long")).drop("__group", "__first"))


def pack(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, text_col: str = "text", id_col: str = "doc_id",
         with_ids: bool = False, groups: int = 1024, order_cols: Sequence[str] = ()) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as it can.

    Returns one row per piece: the columns of :func:`tokenised_pieces`, then
    ``sequence_id`` and ``offset``; the pieces of a sequence follow each other
    without gaps from 0. A null or empty text is one piece with the end token only.
    Repeated rows are packed once each; an empty table gives an empty one.

    With ``order_cols``, sequences follow the order of the documents by these columns:
    of equally long pieces the earlier ones are placed first, and sequences are numbered
    by their earliest piece. The first column holds whole numbers from 0 on.

    Ranks within a length are counted in ``groups`` groups first, so that a length
    shared by much of the corpus is never sorted in one task.
    """
    pieces = stage(tokenised_pieces(docs, tokenizer_path, capacity, 0, text_col, id_col, with_ids, order_cols), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if order_cols:
        last = pieces.agg(F.max(order_cols[0])).first()[0] or 0
        stretch = lambda c: F.floor(c / (last // groups + 1))
        group = stretch(F.col(order_cols[0]))
    else:
        group = F.pmod(F.xxhash64(id_col, "piece"), F.lit(groups))
    ranked = _number(pieces.withColumn("__group", group), ["length"], [*order_cols, id_col, "piece"])
    places = sorted(plan(counts, capacity))
    table = np.array(places, np.int64).reshape(-1, 6)
    key = table[:, 0] << 44 | table[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("__rank").to_numpy()
            row = table[np.searchsorted(key, length << 44 | rank, side="right") - 1]
            at = rank - row[:, 1]
            columns = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "__rank"]
            columns += [pa.array(row[:, 3] + at // row[:, 4]), pa.array(row[:, 5] + at % row[:, 4] * length)]
            yield pa.RecordBatch.from_arrays(columns, names=names + ["sequence_id", "offset"])

    names = pieces.columns
    schema = T.StructType([pieces.schema[c] for c in names]
                          + [T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    placed = ranked.select(*names, "__rank").mapInArrow(place, schema)
    if not order_cols:
        return placed
    placed = stage(placed, "placed-pieces")
    firsts = placed.groupBy("sequence_id").agg(F.min(F.struct(*order_cols)).alias("__at"))
    numbers = _number(firsts.withColumn("__group", stretch(F.col("__at")[order_cols[0]])), [], ["__at", "sequence_id"])
    return (placed.join(numbers.select("sequence_id", "__rank"), "sequence_id").withColumn("sequence_id", F.col("__rank"))
            .select(*(c for c in placed.columns if c not in order_cols)))
