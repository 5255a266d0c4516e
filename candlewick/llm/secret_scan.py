"""Secret detection that asks how many owners share a candidate.

Known formats are found by pattern in each text. Beyond them, any long token
whose neighbouring characters are unlike those of words is a candidate. Its hash is counted over the whole
corpus by distinct repositories and owners: a value that many of either hold is a
copied example, while one that a single owner holds in few repositories looks like a
live credential. Copies of a text count once, as they say nothing about the value.
Only hashes of candidates leave the texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.staging import stage
from candlewick.llm.text_arrays import map_texts

#: Span kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}")
#: The letters that often follow each letter in English, German, French and Spanish words.
_FOLLOWERS = ("a:bcdgilmnprstuvy b:aeiloru c:aehiklortu d:aeiorsu e:abcdeghilmnprstuvx f:aefiortu g:aehilnorsu h:aeilnort "
              "i:abcdefglmnorstv j:aeou k:aeinot l:adeilostuy m:abeimopu n:acdefgiknostuz o:bcdfgilmnprstuvw p:aehiloprtu "
              "q:u r:abcdegiklmnorstuy s:acehiopstu t:aehilorstuz u:abcegilmnprst v:aeio w:aehio x:ipt y:eos z:aeiu")
COMMON = frozenset(x[0] + y for x in _FOLLOWERS.split() for y in x[2:])
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("kind", T.IntegerType()),
                      T.StructField("end", T.LongType()), T.StructField("value_hash", T.StringType())])


def _random(value: str) -> bool:
    """Whether over a third of the neighbouring characters are unusual in words, as in nearly all
    random keys, with or without digits. Numbers alone don't count."""
    low = value.lower()
    pairs = [a + b for a, b in zip(low, low[1:]) if a.isalnum() and b.isalnum()]
    return len(set(value)) >= 6 and any(map(str.isalpha, value)) and 3 * sum(p not in COMMON for p in pairs) > len(pairs)


def find_spans(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, hash of the value) of every candidate, in code points; ends are exclusive.

    Matches of one kind don't overlap. A long token counts only where no known format lies.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    known = [(a, b) for a, _, b, _ in found]
    found += [(m.start(), 3, m.end(), m[0]) for m in TOKEN.finditer(text)
              if _random(m[0]) and not any(a < m.end() and m.start() < b for a, b in known)]
    return [(a, k, b, hashlib.sha256(v.encode("utf-8", "replace")).hexdigest()) for a, k, b, v in sorted(found)]


def _scan(texts: Sequence[str | None]) -> dict[str, object]:
    return {"__spans": [[{"start": a, "kind": k, "end": b, "value_hash": h} for a, k, b, h in find_spans(t)]
                        for t in texts]}


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", owner_col: str = "source",
         repository_col: str | None = None, most_owners: int = 1, most_repositories: int = 10) -> DataFrame:
    """Find secrets in every whole text.

    Returns ``id_col``, then ``spans`` (array of start, kind, end and value
    hash, ordered by start, then kind), ``n_live`` and ``n_example``. Spans of
    known formats always stay; a long token is added (kind ``owned``) when at
    most ``most_owners`` owners hold its value, in at most ``most_repositories``
    repositories. ``n_live`` counts the values held by that few and ``n_example`` the
    others. The repository is the document itself unless ``repository_col`` names one.
    Equal texts count as one document of one owner, wherever they lie. Null texts have no spans; rows without an
    owner share one; repeated rows each get their own result.
    """
    scanned = map_texts(docs.select(docs[id_col].alias("__id"), docs[owner_col].alias("__owner"),
                                    docs[repository_col or id_col].cast("string").alias("__repository"),
                                    F.xxhash64(docs[text_col]).alias("__copy"), docs[text_col].alias("__body")),
                        "__body", [T.StructField("__spans", T.ArrayType(_SPAN))], lambda: _scan,
                        ["__id", "__owner", "__repository", "__copy"])
    rows = stage(scanned.withColumn("__row", F.monotonically_increasing_id()), "secret-candidates")
    spans = rows.select("__row", "__owner", "__repository", "__copy", F.explode("__spans").alias("s")).select("*", "s.*")
    # Each step is summed up within tasks first, also for a value that fills a third of the corpus.
    holders = (spans.groupBy("value_hash", "__copy").agg(F.min(F.struct("__owner", "__repository")).alias("first"))
               .select("value_hash", "first.*").distinct()
               .groupBy("value_hash", "__owner").agg(F.count("*").alias("repositories"))
               .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories")))
    judged = (spans.select("__row", "s", "value_hash").join(holders, "value_hash")
              .withColumn("live", (F.col("owners") <= most_owners) & (F.col("repositories") <= most_repositories))
              .groupBy("__row").agg(
                  F.array_sort(F.collect_list(F.when(F.col("live") | (F.col("s.kind") < 3), F.col("s")))).alias("spans"),
                  F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_example")))
    return (rows.select("__row", F.col("__id").alias(id_col)).join(judged, "__row", "left")
            .select(id_col, F.coalesce("spans", F.array().cast(T.ArrayType(_SPAN))).alias("spans"),
                    F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_example", F.lit(0)).alias("n_example")))


def mask_secrets(text: str | Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of all secrets of the known formats; built from SQL functions."""
    assign = r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)[A-Za-z0-9+/_.=-]{6,}"
    return F.regexp_replace(F.regexp_replace(text, assign, f"$1{mask}"), f"{ACCESS.pattern}|{HEX.pattern}", mask)
