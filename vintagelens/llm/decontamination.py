"""Find documents that hold passages of benchmark questions and answers.

All windows of consecutive benchmark words go into one Aho-Corasick automaton,
and every document is read through it once. Texts are compared as words: ASCII
letters in lower case, other ASCII signs as separators, everything else as it
is. Hits are mapped back to code point offsets of the original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.stored import stored

WINDOW_WORDS = 10
#: Benchmark text that one automaton may hold. A larger benchmark is dealt into
#: several automata, and the documents are read once for each.
AUTOMATON_BYTES = 32 << 20

#: Bytes to word signs: 0-9, a-z and all of a non-ASCII character stay, A-Z become a-z.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

_HITS = "id {id}, n_words long, items array<string>, spans array<struct<first:int,last:int,start:int,end:int>>"


def normal_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text as they are compared."""
    return text.translate(_NORMAL).split() if text else []


def _as_text(words: list[bytes]) -> str:
    """Words between single spaces, one character a byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def build_automaton(items: list[tuple[str, str]], window: int) -> ahocorasick.Automaton:
    """An automaton whose matches give (characters of the window, items that have it)."""
    owners: defaultdict[str, set[str]] = defaultdict(set)
    for item, text in items:
        words = normal_words(text.encode())
        for k in range(max(1, len(words) - window + 1) if words else 0):
            owners[_as_text(words[k : k + window])].add(item)
    automaton = ahocorasick.Automaton()
    for passage, held_by in owners.items():
        automaton.add_word(passage, (len(passage), tuple(sorted(held_by))))
    if owners:
        automaton.make_automaton()
    return automaton


def _find(automaton: ahocorasick.Automaton, words: list[bytes]) -> tuple[set[str], list[tuple[int, int]]]:
    """Items found, and the runs of hit words as (first, one after the last)."""
    text, items, found = _as_text(words), set(), []
    for end, (length, held_by) in automaton.iter(text):
        items.update(held_by)
        found.append((end - length + 1, end))
    if not found:
        return items, []
    spaces = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
    runs: list[tuple[int, int]] = []
    for first, last in sorted((int(np.searchsorted(spaces, a)), int(np.searchsorted(spaces, b))) for a, b in found):
        if runs and first <= runs[-1][1]:
            runs[-1] = (runs[-1][0], max(last, runs[-1][1]))
        else:
            runs.append((first, last))
    return items, runs


def _scanner(shared: Broadcast, window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = build_automaton(shared.value, window)
        for batch in batches:
            counts, items, spans = [], [], []
            for text in batch.column("text").cast(pa.binary()):
                raw = text.as_py()
                words = normal_words(raw)
                found, runs = _find(automaton, words) if words and len(automaton) else ((), [])
                at = [m.span() for m in _WORD.finditer(raw.decode())] if runs else []
                counts.append(len(words))
                items.append(sorted(found))
                spans.append([{"first": a, "last": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in runs])
            place = pa.struct([(k, pa.int32()) for k in ("first", "last", "start", "end")])
            columns = [batch.column("id"), pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.string())), pa.array(spans, pa.list_(place))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "items", "spans"])

    return scan


def _shared_items(benchmark: DataFrame, automaton_bytes: int, item: str, text: str) -> list[Broadcast]:
    """The benchmark's (id, text) pairs, in parts of a bounded size each."""
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text")).dropna().distinct()
    held = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-held // automaton_bytes) or 1
    own = [items.filter(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).orderBy("item", "text") for part in range(parts)]
    return [benchmark.sparkSession.sparkContext.broadcast([(r.item, r.text) for r in rows.collect()]) for rows in own]


def documents_without_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The documents that hold no window of the benchmark, with all their columns."""

    def clean(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = build_automaton(shared.value, window)
            for batch in batches:
                texts = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
                words = (normal_words(t.as_py()) for t in texts)
                yield batch.filter(pa.array([not (w and len(automaton) and _find(automaton, w)[1]) for w in words], pa.bool_()))

        return keep

    for shared in _shared_items(benchmark, automaton_bytes, item, item_text):
        docs = docs.mapInArrow(clean(shared), docs.schema)
    return docs


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Per document: id, n_words, n_hit, items, spans, contaminated.

    A window is that many consecutive words of an item; an item with fewer
    words is one window, one without words or id has none. n_hit counts the
    document's words inside any occurrence of a window, items holds the ids (as
    text, sorted) with an occurring window, spans the hit stretches as code
    point offsets of the original, end exclusive. Null and empty texts have no
    words and no hits; items repeated in the benchmark count once. Rows that
    repeat an id are judged each for itself.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = _HITS.format(id=rows.schema["id"].dataType.simpleString())
    parts = _shared_items(benchmark, automaton_bytes, item, item_text)
    if len(parts) == 1:
        found = rows.mapInArrow(_scanner(parts[0], window), schema)
    else:
        # What the automata find in a row is put together by the number it is stored with.
        numbered = rows.select(F.struct("id", F.monotonically_increasing_id().alias("row")).alias("id"), "text").transform(stored)
        schema = _HITS.format(id=numbered.schema["id"].dataType.simpleString())
        found = reduce(DataFrame.unionByName, [numbered.mapInArrow(_scanner(shared, window), schema) for shared in parts])
        each = F.flatten(F.collect_list("spans")).alias("spans")
        found = found.groupBy("id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("items")).alias("items"), each)
        found = found.withColumn("id", F.col("id.id"))

    def add(kept: F.Column, x: F.Column) -> F.Column:
        more = F.greatest(x["last"] - F.greatest(x["first"], kept["end"]), F.lit(0))
        return F.struct((kept["n"] + more).alias("n"), F.greatest(kept["end"], x["last"]).alias("end"))

    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    n_hit = F.aggregate(F.array_sort("spans"), start, add, lambda x: x["n"]).cast("long")
    spans = F.transform(F.array_sort("spans"), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    return found.select(
        F.col("id").alias(id), "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"),
        spans.alias("spans"), (F.size("spans") > 0).alias("contaminated"),
    )
