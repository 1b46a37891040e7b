"""Language identification from averaged hashed subword embeddings.

A text is the average of the embeddings of its letter n-grams, which a linear
softmax layer maps to languages. Both layers are trained here by stochastic
gradient descent. For predictions they are multiplied into one table of scores
per n-gram bucket, so a text costs one table lookup per letter and length.
Confidences are calibrated on documents that training has not seen, and texts
below a confidence are rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.shingles import runs, text_bytes

UNKNOWN = "und"
BUCKET_BITS = 16
GRAMS = (2, 3, 4)
WIDTH = 16
#: The model is fitted on about this many documents of each language, of up to
#: this many characters each.
DOCS_PER_LANGUAGE = 400
TRAINING_CHARS = 20_000
EPOCHS = 6

#: Bytes as the model sees them: a-z for A-Z, a space for other ASCII signs.
_SEEN = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


def gram_buckets(data: np.ndarray) -> list[np.ndarray]:
    """For each n-gram length the bucket of the n-gram that starts at each byte."""
    seen = _SEEN[data]
    grams, found = seen, []
    for n in range(2, max(GRAMS) + 1):
        grams = grams[:-1] | (seen[n - 1 :] << np.uint32(8 * (n - 1)))
        if n in GRAMS:
            found.append((((grams + np.uint32(n)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS)).astype(np.intp))
    return found


@dataclass
class LanguageModel:
    """Languages and, per n-gram bucket, their calibrated scores."""

    languages: list[str]
    scores: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(language number or -1, confidence) per text; -1 for texts without a letter."""
        data, at = text_bytes(texts)
        sums, counts = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for n, buckets in zip(GRAMS, gram_buckets(data) if len(data) >= max(GRAMS) else _short(data), strict=True):
            held = np.flatnonzero(np.diff(at) >= n)
            if len(held):
                edges = np.stack((at[held], at[held + 1] - n + 1), axis=1).ravel()
                padded = np.vstack((self.scores[buckets], np.zeros((1, len(self.languages)), np.float32)))
                sums[held] += np.add.reduceat(padded, edges, axis=0, dtype=np.float64)[::2]
                counts[held] += edges[1::2] - edges[::2]
        chances = _softmax(sums / np.maximum(counts, 1)[:, None])
        letters = np.concatenate(([0], np.cumsum((_SEEN[data] >= 97) & (_SEEN[data] < 128))))
        best = chances.argmax(axis=1)
        for k in np.flatnonzero(letters[at[1:]] == letters[at[:-1]]):  # no ASCII letter: look at the signs themselves
            if not any(map(str.isalpha, texts[int(k)].as_py() or "")):
                best[k] = -1
        return best, np.where(best < 0, 0.0, chances.max(axis=1))


def _short(data: np.ndarray) -> list[np.ndarray]:
    """The buckets of fewer bytes than the longest n-gram has."""
    padded = gram_buckets(np.concatenate((data, np.full(max(GRAMS), 32, np.uint8))))
    return [found[: max(0, len(data) - n + 1)] for n, found in zip(GRAMS, padded, strict=True)]


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Different buckets of a text, and the share of its n-grams in each."""
    data = np.frombuffer(text.encode(), np.uint8)
    found = np.concatenate(gram_buckets(data) if len(data) >= max(GRAMS) else _short(data))
    buckets, counts = np.unique(found, return_counts=True)
    return buckets, (counts / max(1, len(found))).astype(np.float32)


def train_language_model(rows: list[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit on (text, language) pairs; every fifth pair only calibrates.

    Each text also gives a passage of a few words, so that short texts are
    known as well.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({language for _, language in rows})
    if not languages:
        return LanguageModel([UNKNOWN], np.zeros((1 << BUCKET_BITS, 1), np.float32))
    examples: list[list[tuple[np.ndarray, np.ndarray, int]]] = [[], []]
    for k, (text, language) in enumerate(rows):
        words = text.split()
        start = int(rng.integers(0, max(1, len(words) - 3)))
        for part in (text, " ".join(words[start : start + int(rng.integers(1, 12))])):
            buckets, shares = _features(part)
            if len(buckets):
                examples[k % 5 == 4].append((buckets, shares, languages.index(language)))
    embeddings = rng.uniform(-1 / WIDTH, 1 / WIDTH, (1 << BUCKET_BITS, WIDTH)).astype(np.float32)
    output = np.zeros((WIDTH, len(languages)), np.float32)
    total = EPOCHS * len(examples[0])
    for k in range(total):
        if k % len(examples[0]) == 0:
            order = rng.permutation(len(examples[0]))
        buckets, shares, language = examples[0][order[k % len(order)]]
        rate = np.float32(0.5 * (1 - k / total))
        hidden = shares @ embeddings[buckets]
        error = -_softmax(hidden @ output)
        error[language] += 1
        back = output @ error
        output += rate * np.outer(hidden, error)
        # The step is scaled to move the average as far for a long text as for a short one.
        embeddings[buckets] += rate / (shares @ shares) * shares[:, None] * back
    scores = embeddings @ output
    return LanguageModel(languages, (scores * _sharpness(scores, examples[1] or examples[0])).astype(np.float32))


def _sharpness(scores: np.ndarray, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> float:
    """The factor on all scores under which the examples' languages are likeliest."""
    logits = np.array([shares @ scores[buckets] for buckets, shares, _ in examples])
    truth = np.array([language for *_, language in examples])
    factors = np.geomspace(0.1, 10, 41)
    loss = [-np.log(_softmax(logits * f)[np.arange(len(truth)), truth] + 1e-9).mean() for f in factors]
    return float(factors[int(np.argmin(loss))])


def learn_languages(docs: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", language: str = "lang") -> LanguageModel:
    """Train on a bounded sample of the documents that learn selects and that have a language."""
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text"), F.col(language).alias("language"), learn.alias("learn"))
    known = known.filter("learn and text is not null and language is not null")
    counts = {r.language: r["count"] for r in known.groupBy("language").count().collect()}  # one row a language
    if not counts:
        return train_language_model([])
    chance = F.element_at(F.create_map(*[F.lit(x) for k, c in counts.items() for x in (k, DOCS_PER_LANGUAGE / c)]), F.col("language"))
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    picked = known.filter((draw < chance) & (F.length("text") <= TRAINING_CHARS)).select("id", "text", "language")
    rows = sorted(picked.collect(), key=lambda r: (str(r.id), r.text, r.language))
    return train_language_model([(r.text, r.language) for r in rows])


def _predictor(shared: object, least: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = shared.value
        names = [*model.languages, UNKNOWN]
        for batch in batches:
            for run in runs(batch):
                best, chance = model.predict(run.column("text"))
                accepted = (best >= 0) & (chance >= least)
                columns = [run.column(c) for c in run.schema.names if c != "text"]
                made = [pa.array([names[b] for b in best], pa.string()), pa.array(chance), pa.array(accepted)]
                names_out = [*[c for c in run.schema.names if c != "text"], "lang_pred", "score", "accepted"]
                yield pa.RecordBatch.from_arrays([*columns, *made], names_out)

    return predict


def identify_languages(
    docs: DataFrame, model: LanguageModel, least_confidence: float = 0.3, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: id, lang_pred, score, accepted.

    Null texts and texts without a letter are "und" with score 0. A text is
    accepted if it has a language with at least the given confidence; the
    default only turns away texts that speak for no language. Very long texts
    are read whole; repeated rows get the same answer each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(_predictor(shared, least_confidence), f"id {kind}, lang_pred string, score double, accepted boolean")
    return found.withColumnRenamed("id", id)


def documents_in_known_language(docs: DataFrame, model: LanguageModel, least_confidence: float = 0.3, text: str = "text") -> DataFrame:
    """The documents whose language is accepted, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, text):
                best, chance = shared.value.predict(run.column(run.schema.get_field_index(text)))
                yield run.filter(pa.array((best >= 0) & (chance >= least_confidence)))

    return docs.mapInArrow(keep, docs.schema)
