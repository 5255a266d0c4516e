"""Quality rules whose cutoffs keep a promised share of good documents.

Each rule rejects texts whose signal lies above a cutoff. Documents labelled as
good serve as the holdout: cutoffs are allowed only where the exact binomial bound
says that all rules together reject at most the allowed share of good documents.

The cutoffs of all rules are tightened in one order, which is fixed without looking
at the good documents it is tested on. Testing goes from the loosest cutoffs to the
strictest and ends at the first failure, so that the bound needs no correction for
the number of rules or cutoffs, only for that of the strata. Among the allowed
steps, the one that best tells bad from good documents is taken.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.staging import stage
from candlewick.llm.text_arrays import TextBlock, blocks, map_texts, mix, mix_within, runs

SYMBOLS = "#*$%&|<>"
LEVELS = 100  # cutoffs tried for each rule
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def signals() -> dict[str, Column]:
    """The rules' signals, each between 0 and 1, from the counts of a text."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "symbols": F.least(F.col("n_symbols") / words, F.lit(1.0)),
        "repeats": F.col("n_repeat_words") / words,
        "same_lines": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
        "capitals": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
        "long_words": F.least(F.col("word_chars") / words / 40, F.lit(1.0)),
    }


def _later_equal(text: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For hashed items in order: which equal an earlier one of their text, and which have any equal."""
    key = mix_within(value, text)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:]] = same
    shared[order[1:]] = same
    shared[order[:-1]] |= same
    return later, shared


def count_block(block: TextBlock) -> dict[str, np.ndarray]:
    codes, n = block.codes, len(block)
    space = block.is_space()
    starts, ends = runs(~space)
    owner = block.text_of(starts)
    symbol, capital = np.zeros(128, bool), np.zeros(128, bool)
    symbol[[ord(c) for c in SYMBOLS]] = True
    capital[65:91] = True
    low = np.minimum(codes, 127)
    # Words in three-word windows that occur twice or more in their text.
    word = block.hashes(starts, ends)
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, int)
    window = word[inside] + mix(word[inside + 1] + np.uint64(1)) + mix(word[inside + 2] + np.uint64(2))
    found = inside[_later_equal(owner[inside], window)[1]]
    repeated = np.zeros(len(starts), bool)
    for o in range(3):
        repeated[found + o] = True
    # Lines that hold a word and equal an earlier line of their text.
    stops = np.flatnonzero(codes == 10)
    begins = np.concatenate(([0], stops[:-1] + 1))
    held = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[held], stops[held]
    line_owner = block.text_of(begins)
    later = _later_equal(line_owner, block.hashes(begins, stops))[0]
    return {
        "n_words": np.bincount(owner, minlength=n), "word_chars": block.sum_by_text(~space),
        "n_symbols": block.sum_by_text(symbol[low]), "n_dup_lines": np.bincount(line_owner[later], minlength=n),
        "n_repeat_words": np.bincount(owner[repeated], minlength=n),
        "n_lines": np.bincount(line_owner, minlength=n), "n_capitals": block.sum_by_text(capital[low]),
    }


def count_texts(texts: Sequence[str | None]) -> dict[str, object]:
    found = [count_block(b) for b in blocks(texts)]
    return {name: np.concatenate([x[name] for x in found]).astype(np.int64) for name in COUNTS}


def text_counts(docs: DataFrame, text_col: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Word, line and character counts of every whole text; a null text counts as empty."""
    return map_texts(docs, text_col, [T.StructField(c, T.LongType()) for c in COUNTS], lambda: count_texts, keep)


def _chance_of_at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) for X ~ Binomial(n, p), summed exactly."""
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
            + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def most_rejections(n: int, share: float, error: float) -> int:
    """The largest count of rejected good documents out of ``n`` for which the exact upper
    bound of the rejected share stays within ``share``; -1 if even none is too many."""
    low, high = -1, max(int(n * share), 0)
    while low < high:
        middle = (low + high + 1) // 2
        if n and _chance_of_at_most(middle, n, share) <= error:
            low = middle
        else:
            high = middle - 1
    return low


def tightening_order(bad: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The step, from 1 on, at which each rule (row) begins to reject each level (column).

    ``bad`` and ``rest`` count documents by rule and level. Levels come the earlier the
    larger the share of bad documents from there on, and those of a rule from the highest to
    the lowest. Level 0 is never rejected: its step lies beyond all others.
    """
    above = lambda x: np.cumsum(x[:, ::-1], axis=1)[:, ::-1]
    # A few documents more in the denominator keep levels with hardly any documents from coming first.
    share = np.maximum.accumulate(above(bad) / (above(bad) + above(rest) + 10), axis=1)[:, 1:]
    rule, level = np.indices(share.shape)
    order = np.lexsort((rule.ravel(), -level.ravel(), -share.ravel()))
    steps = np.full(bad.shape, share.size + 1)
    steps[rule.ravel()[order], level.ravel()[order] + 1] = np.arange(1, share.size + 1)
    return steps


def choose_step(good: np.ndarray, bad: np.ndarray, most: int) -> int:
    """The step to stop at, or 0 (reject nothing), with at most ``most`` good documents rejected.

    ``good`` and ``bad`` count the labelled documents by the step that first rejects them.
    """
    lost, hit = np.cumsum(good)[:-1], np.cumsum(bad)[:-1]
    gain = np.where(lost <= most, hit / max(bad.sum(), 1) - 2 * lost / max(good.sum(), 1), -1)
    best = np.flatnonzero(gain >= max(gain.max(), 0) - 1e-12)
    return 0 if not len(best) or best[0] == 0 else int(best[len(best) // 2])


def cutoffs(counts: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
            stratum_col: str = "lang", false_rejections: float = 0.05, error: float = 0.05) -> dict[str, dict[str, int]]:
    """For each stratum, the cutoff level of each rule, learnt from all labelled documents.

    With probability ``1 - error`` at most ``false_rejections`` of the good
    documents of each stratum are rejected by all rules together. Strata with too few
    good documents to promise that for any cutoff are left out. Only counts by
    stratum, rule and level reach the driver.
    """
    rules = signals()
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("__label"))
    levels = counts.join(known, id_col, "left").select(
        F.coalesce(stratum_col, F.lit("")).alias("stratum"), F.coalesce("__label", F.lit(2)).alias("label"),
        F.array(*(F.ceil(c * LEVELS).cast("int") for c in rules.values())).alias("levels"))
    rows = (levels.select("stratum", "label", F.posexplode("levels").alias("rule", "level"))
            .groupBy("stratum", "label", "rule", "level").count().collect())
    table: dict[str, np.ndarray] = {}
    for r in rows:
        own = table.setdefault(r["stratum"], np.zeros((3, len(rules), LEVELS + 1), np.int64))
        own[r["label"], r["rule"], r["level"]] += r["count"]
    n_good = {s: int(x[1, 0].sum()) for s, x in table.items() if x[1].any()}
    most = {s: most_rejections(n, false_rejections, error / len(n_good)) for s, n in n_good.items()}
    most = {s: n for s, n in most.items() if n >= 0}
    if not most:
        return {}
    everything = sum(table.values())
    # The good documents of a stratum have no say in the order that they test.
    steps = {s: tightening_order(everything[0], everything[1] - table[s][1] + everything[2]) for s in most}
    orders = counts.sparkSession.createDataFrame([(s, x.ravel().tolist()) for s, x in steps.items()],
                                                 "stratum string, steps array<int>")
    first = F.array_min(F.transform("levels", lambda level, rule: F.get("steps", rule * (LEVELS + 1) + level)))
    tested = {s: np.zeros((2, len(rules) * LEVELS + 2), np.int64) for s in most}
    for r in (levels.where("label < 2").join(F.broadcast(orders), "stratum")
              .groupBy("stratum", "label", first.alias("step")).count().collect()):
        tested[r["stratum"]][r["label"], r["step"]] += r["count"]
    found = {}
    for s, (bad, good) in tested.items():
        allowed = steps[s] > choose_step(good, bad, most[s])
        found[s] = {rule: int(n) - 1 for rule, n in zip(rules, allowed.sum(axis=1), strict=True)}
    return found


def judge(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
          stratum_col: str = "lang", label_col: str = "quality", least_words: int = 50,
          most_repeats: int = 50, **promise: float) -> DataFrame:
    """Decide which documents to keep.

    Returns ``id_col``, ``stratum_col``, the counts, ``base_failed`` (under
    ``least_words`` words, or over ``most_repeats`` per cent of them repeated),
    ``failed_rules``, ``kept`` and ``calibrated``. Null and empty texts count as having no
    words and fail. Rows without a stratum form one of their own. A stratum with too
    few good labels rejects nothing beyond the base rules, and its rows aren't
    ``calibrated``. Repeated rows each get their own result, and an empty table gives an
    empty one.
    """
    counts = stage(text_counts(docs, text_col, [id_col, stratum_col]), "text-counts")
    words = F.col("n_words")
    base = (words < least_words) | (F.col("n_repeat_words") * 100 > words * most_repeats)
    # Only documents that pass the base rules can still be lost or caught.
    found = cutoffs(counts.where(~base), labels, label_col, id_col, stratum_col, **promise)
    stratum = F.coalesce(stratum_col, F.lit(""))
    failed = []
    for rule, value in signals().items():
        limit = reduce(lambda rest, s: F.when(stratum == s, F.lit(found[s][rule])).otherwise(rest),
                       sorted(found), F.lit(LEVELS))
        failed.append(F.when(F.ceil(value * LEVELS) > limit, F.lit(rule)))
    return (counts.withColumn("base_failed", base)
            .withColumn("failed_rules", F.array_compact(F.array(*failed)))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .withColumn("calibrated", stratum.isin(sorted(found))))
