"""Token ids of documents in ORC files, in ascending order of document id.

ORC stores the ids with integer run-length encoding in stripes that can be read
in parallel. Row indexes and Bloom filters on the document id let a reader skip
all stripes and row groups that cannot hold the documents it asks for.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from vintagelens.llm.shingles import runs

END_ID = 2
#: Texts are encoded in runs of about this many bytes; a longer text makes its own run.
RUN_BYTES = 12 << 20
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(16 << 20),
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
#: Words that are encoded as one text, and such texts at a time: encodings take much memory.
JOINED_WORDS = 500
JOINED_TEXTS = 20
STORED = "doc_id long, shard int, copies int, n_tokens long, ids array<int>"

#: Signs that end a word, with the letter before them and the white space after. Those
#: of contractions and of special tokens are left out: they can be part of a longer unit.
#: The one letter whose small form ends in a mark is left out too: the mark joins the sign.
_WORD_END = r"""([^\PL\x{130}])([!"#$%&()*+,\-./:;=?@\[\\\]^_`{}~]+)(?:\s|$)"""


class WordEncoder:
    """Encodes texts word by word, and each different word of a call once.

    This holds for tokenizers that drop white space, lower-case their input and
    mark the last token of a word: there the ids of a text are those of its
    words, one after the other. Signs at the end of a word count as a word of
    their own.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.whole = tokenizer
        # Lower-case ASCII letters pass the steps before the model unchanged.
        self.plain = Tokenizer(tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[k for token, k in tokenizer.get_vocab().items() if token.endswith(tokenizer.model.end_of_word_suffix)]] = True

    def _letters(self, words: pa.Array, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of words of letters and how many each has; none if a word has several parts."""
        # Many words as a few longer texts cost half of so many short ones.
        cuts = pa.array(np.append(np.arange(0, len(words), JOINED_WORDS), len(words)), pa.int32())
        texts = pc.binary_join(pa.ListArray.from_arrays(cuts, words), " ").to_pylist()
        parts = (texts[k : k + JOINED_TEXTS] for k in range(0, len(texts), JOINED_TEXTS))
        ids = np.concatenate([np.array(found.ids, np.int32) for part in parts for found in tokenizer.encode_batch_fast(part, add_special_tokens=False)])
        ends = np.flatnonzero(self.ends_word[ids])
        return (ids, np.diff(ends, prepend=-1)) if len(ends) == len(words) else None

    def _any(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [found.ids for found in self.whole.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array(list(chain.from_iterable(ids)), np.int32), np.array([len(x) for x in ids], np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of different words, where each word's ids begin among them, and how many it has."""
        ascii_letters = pc.ascii_is_alpha(words).to_numpy(zero_copy_only=False)
        letters = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        ids, sizes, begins, held = [], np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), 0
        for chosen, tokenizer in ((ascii_letters, self.plain), (letters & ~ascii_letters, self.whole), (~letters, None)):
            at = np.flatnonzero(chosen)
            if not len(at):
                continue
            some = words.take(pa.array(at))
            found, counts = (tokenizer and self._letters(some, tokenizer)) or self._any(some)
            sizes[at] = counts
            begins[at] = held + np.cumsum(counts) - counts
            ids.append(found)
            held += len(found)
        return np.concatenate([np.zeros(0, np.int32), *ids]), begins, sizes

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text's followed by end_id, and where each text's ids start."""
        split = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, _WORD_END, r"\1 \2 "))
        words = split.flatten().dictionary_encode()
        # The tokenizer looks for special tokens and composes marks before letters become small.
        early = pc.or_(pc.match_substring(words.dictionary, "<|"), pc.invert(pc.string_is_ascii(words.dictionary)))
        small = pc.if_else(early, words.dictionary, pc.ascii_lower(words.dictionary)).dictionary_encode()
        ids, begins, sizes = self._encode_words(small.dictionary)
        order = small.indices.to_numpy()[words.indices.to_numpy()]
        begins, sizes = begins[order], sizes[order]
        after = np.cumsum(sizes)
        flat = ids[np.repeat(begins - (after - sizes), sizes) + np.arange(after[-1] if len(after) else 0)]
        ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64))
        at = np.concatenate(([0], after))[ends]
        return np.insert(flat, at, end_id), np.concatenate(([0], at + np.arange(1, len(at) + 1)))


_encoders: dict[str, WordEncoder] = {}


def _encoding(path: str, model: object, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        if path not in _encoders:
            _encoders[path] = WordEncoder(Tokenizer.from_str(model.value))
        for batch in batches:
            for run in runs(batch, run_bytes=RUN_BYTES):
                ids, at = _encoders[path].encode(run.column("text"), end_id)
                held = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([run.column("doc_id"), run.column("copies"), pa.array(np.diff(at), pa.int64()), held], ["doc_id", "copies", "n_tokens", "ids"])

    return encode


def _merge_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal rows, with their number."""
    for batch in batches:
        if not batch.num_rows:
            continue
        same = [pc.equal(batch.column(c)[1:], batch.column(c)[:-1]).fill_null(False) for c in ("doc_id", "text")]
        starts = np.flatnonzero(np.concatenate(([True], ~pc.and_(*same).to_numpy(zero_copy_only=False))))
        copies = np.diff(np.append(starts, batch.num_rows)).astype(np.int32)
        kept = batch.take(pa.array(starts))
        yield pa.RecordBatch.from_arrays([kept.column("doc_id"), kept.column("text"), pa.array(copies)], ["doc_id", "text", "copies"])


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, id: str = "doc_id", text: str = "text", repeated: bool = False
) -> None:
    """Encode every document and write its ids to a new folder of ORC files.

    Files follow one another in ascending order of id, and so do the rows in
    each. Null and empty texts have the end id only; a null id comes first;
    repeated ids are kept, one row each. tokenizer is a tokenizer.json file of
    a tokenizer that lower-cases, drops white space and marks ends of words.

    With repeated, equal rows that follow one another are encoded and stored once,
    with their number; readers repeat them. Other copies stay rows of their own.
    """
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = rows.mapInArrow(_merge_copies, "doc_id long, text string, copies int") if repeated else rows.withColumn("copies", F.lit(1))
    encoded = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        _encoding(tokenizer, model, end_id), "doc_id long, copies int, n_tokens long, ids array<int>"
    )
    writer = encoded.select("doc_id", F.spark_partition_id().alias("shard"), "copies", "n_tokens", "ids").write
    writer.options(**ORC_OPTIONS).orc(path)


def _stored_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED).orc(path)


def _repeat(rows: DataFrame) -> DataFrame:
    """Each row as often as its number of copies says."""
    return rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).drop("copy", "copies")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, shard, n_tokens, ids. Filters on doc_id skip stripes."""
    return _repeat(_stored_rows(spark, path))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        at, flat = ids.offsets.to_numpy(), ids.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("shard"), batch.column("copies"), pa.array(np.diff(at), pa.int64()), pa.array(sums, pa.int64())],
            ["doc_id", "shard", "copies", "n_tokens", "ids_crc32"],
        )


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start, n_tokens, ids_crc32.

    start counts the ids of all documents before it; ids_crc32 is the checksum
    of its ids as little-endian unsigned 32-bit integers.
    """
    rows = _stored_rows(spark, path)
    found = _repeat(rows.mapInArrow(_checksums, "doc_id long, shard int, copies int, n_tokens long, ids_crc32 long"))
    shards = rows.groupBy("shard").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("held"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard").orderBy("doc_id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("before") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))
    return found.join(shards, "shard").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
