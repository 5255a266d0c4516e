"""Texts as NumPy arrays, for the operators that read every character.

A task receives its rows in Arrow batches. The texts of a batch are laid end to
end as code points in blocks of about a million characters (one longer text
makes a block of its own), so that word boundaries, hashes of substrings and
sums per text are array operations rather than Python loops over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_CHARS = 1 << 20
BATCH_ROWS = 1000
#: White space that separates words: space and the ASCII controls 9 to 13.
SPACES = np.zeros(128, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

# Base of the polynomial hash and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**n modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        size = max(n + 1, BLOCK_CHARS + 65)
        table = np.full(size, base, np.uint64)
        table[0] = 1
        have = np.multiply.accumulate(table)
        if size <= 4 * BLOCK_CHARS:
            _powers[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can index a table."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def mix_within(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Hashes that are equal for equal values of the same group only."""
    return mix(values ^ mix(groups.astype(np.uint64) + np.uint64(0xD1B54A32D192ED03)))


class TextBlock:
    """Code points of several texts, each followed by a line feed.

    Text ``i`` is ``codes[offsets[i]:offsets[i + 1] - 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        self.codes = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        self.offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def is_space(self) -> np.ndarray:
        return SPACES[np.minimum(self.codes, 127)]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each character position belongs to."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum a per-character array over each text."""
        return np.add.reduceat(values, self.offsets[:-1], dtype=np.int64)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of the substrings from ``starts`` to ``ends`` (exclusive)."""
        if self._sums is None:
            n = len(self.codes)
            terms = (self.codes.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, n)[:n]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        value = (self._sums[ends] - self._sums[starts]) * _power_table(_INVERSE, len(self.codes))[starts]
        return mix(value + (ends - starts).astype(np.uint64))


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and exclusive ends of the stretches where ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask.view(np.int8), prepend=0, append=0))
    return edges[::2], edges[1::2]


def blocks(texts: Sequence[str | None], lower: bool = False) -> Iterator[TextBlock]:
    """Consecutive texts as blocks of bounded size; a null text is an empty one."""
    group: list[str] = []
    size = 0
    for text in texts:
        text = (text.lower() if lower else text) if text else ""
        if group and size + len(text) > BLOCK_CHARS:
            yield TextBlock(group)
            group, size = [], 0
        group.append(text)
        size += len(text) + 1
    if group:
        yield TextBlock(group)


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a thousand, which bounds what a task turns into Python objects at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def row_tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches, one after another."""
    for batch in slices(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow_rows(make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: pa.Schema,
               size: int = BATCH_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` from one that yields rows as tuples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = make(batches)
        while some := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return run


def map_texts(df: DataFrame, text_col: str, fields: Sequence[T.StructField],
              make: Callable[[], Callable[[Sequence[str | None]], dict[str, object]]],
              keep: Sequence[str]) -> DataFrame:
    """Add columns computed from whole texts, one value per row.

    ``make()`` runs once in each task and returns the function that turns a
    batch of texts into a dict of column values. The result has the columns
    ``keep`` of ``df``, then ``fields``; a kept column named like a new one is
    replaced. Rows never move between tasks.
    """
    new = {f.name for f in fields}
    kept = [c for c in keep if c not in new]
    schema = T.StructType([df.schema[c] for c in kept] + list(fields))
    arrow = to_arrow_schema(schema)
    source = df.select(*(df[c] for c in kept), df[text_col].alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in slices(batches):
            values = compute(batch.column(len(kept)).to_pylist())
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            columns += [pa.array(values[f.name], type=arrow.field(f.name).type) for f in fields]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return source.mapInArrow(run, schema)
