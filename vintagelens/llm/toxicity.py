"""Score texts for toxicity with a subsequence string kernel.

Two words are as similar as they share subsequences of three signs, where gaps
cost; an insult with a letter put in or left out, or with another ending, stays
close to its plain form. Gaps of other signs than letters cost nothing, however
many there are, and landmarks are also looked for inside of words. Comparing every word with every labelled text would be
far too slow, so a Nystroem approximation maps words to their similarities with
a few landmarks, word beginnings that labelled texts show to matter. A linear
support vector machine over these, with calibrated scores, does the rest.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.shingles import runs
from vintagelens.llm.stored import stored

ORDER = 3
DECAY = 0.6
LANDMARKS = 32
#: Signs of a word that are compared, with a mark before it and one after its end.
WORD_SIGNS = 11
#: Less similar words count as unlike.
LEAST_SIMILARITY = 0.55
#: The same for stretches inside of words, where there are more to be alike by chance.
LEAST_INSIDE = 0.7
#: The model is fitted on about this many texts of each label, of up to this many characters.
DOCS_PER_LABEL = 800
TRAINING_CHARS = 20_000
#: Words whose landmarks a worker remembers before it starts anew.
REMEMBERED_WORDS = 600_000
RUN_BYTES = 4 << 20

_TRIM = " \t!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~"


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each row the gap-weighted number of common subsequences of ORDER signs.

    left and right hold code points, one word a row, filled up with 0. A
    subsequence weighs DECAY to the power of the stretch it takes in both.
    """
    rows, n = left.shape
    m = right.shape[1]
    same = (left[:, :, None] == right[:, None, :]) & (left[:, :, None] > 0)
    tails = np.ones((n + 1, m + 1, rows), np.float32)  # common subsequences so far, weighed up to the ends
    total = np.zeros(rows, np.float32)
    for length in range(1, ORDER + 1):
        after = np.zeros_like(tails)
        for i in range(n):
            run = np.zeros(rows, np.float32)
            for j in range(m):
                met = np.where(same[:, i, j], np.float32(DECAY**2) * tails[i, j], np.float32(0))
                if length == ORDER:
                    total += met
                else:
                    run = np.float32(DECAY) * run + met
                    after[i + 1, j + 1] = np.float32(DECAY) * after[i, j + 1] + run
        tails = after
    return total


def _signs(words: list[str]) -> np.ndarray:
    """Code points of the words, cut to WORD_SIGNS and filled up with 0."""
    cut = [w[:WORD_SIGNS].ljust(WORD_SIGNS, "\0") for w in words]
    return np.frombuffer("".join(cut).encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(words), WORD_SIGNS)


def without_signs(words: list[str]) -> list[str]:
    """The letters of the words, so that digits and punctuation put in do not part them."""
    return pc.replace_substring_regex(pa.array(words, pa.string()), r"[^\p{L}\p{M}]+", "").to_pylist()


def _letters(signs: np.ndarray) -> np.ndarray:
    """Which signs occur, as 64 bits a word."""
    bits = np.where(signs > 0, np.uint64(1) << (signs % 63).astype(np.uint64), np.uint64(0))
    return np.bitwise_or.reduce(bits, axis=1)


@dataclass
class ToxicityModel:
    """Landmarks with the weights of the support vector machine and of its calibration."""

    landmarks: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))
    bias: float = 0.0
    slope: float = 1.0
    offset: float = -2.0

    def __post_init__(self) -> None:
        self._marks = _signs(self.landmarks) if self.landmarks else np.zeros((0, WORD_SIGNS), np.uint32)
        self._norms = subsequence_kernel(self._marks, self._marks)
        self._held = _letters(self._marks)
        self._inner = _letters(_signs([m.strip("^$") for m in self.landmarks])) if self.landmarks else self._held
        self._known: dict[str, np.ndarray | None] = {}

    def similarities(self, words: list[str]) -> np.ndarray:
        """Kernel values of words and landmarks, each scaled to 1 for equal ones."""
        signs = _signs(words)
        letters = _letters(signs)
        found = np.zeros((len(words), len(self.landmarks)), np.float32)
        # A word close to a landmark has its signs, all but one if there are many.
        missing = np.bitwise_count(self._held[None, :] & ~letters[:, None])
        spare = np.bitwise_count(self._held) > 6
        rows, marks = np.nonzero(missing <= spare[None, :])
        norms = np.zeros(len(words), np.float32)
        near = np.unique(rows)
        norms[near] = subsequence_kernel(signs[near], signs[near])
        for k in range(0, len(rows), 20_000):
            r, m = rows[k : k + 20_000], marks[k : k + 20_000]
            value = subsequence_kernel(signs[r], self._marks[m]) / np.sqrt(np.maximum(norms[r] * self._norms[m], 1e-12))
            found[r, m] = np.where(value >= LEAST_SIMILARITY, value, 0)
        self._look_inside(words, found)
        return found

    def _look_inside(self, words: list[str], found: np.ndarray) -> None:
        """Raise found to the similarities with any stretch of the words as long as the landmark."""
        lengths = np.array([len(w) for w in words], int)
        signs = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words)), lengths)
        room = np.cumsum(lengths)[owner] - 1 - np.arange(len(signs))  # signs from here to the mark at the end
        room[signs == ord("^")] = 0
        bits = np.uint64(1) << (signs % 63).astype(np.uint64)
        sizes = [len(m.strip("^$")) for m in self.landmarks]
        for size in set(sizes):
            held = bits[: max(0, len(bits) - size + 1)].copy()
            for k in range(1, size):
                held |= bits[k : k + len(held)]
            starts = np.flatnonzero(room[: len(held)] >= size)
            held = held[starts]
            for m in (m for m, other in enumerate(sizes) if other == size):
                spare = int(np.bitwise_count(self._inner[m]) > 6)
                close = starts[np.bitwise_count(self._inner[m] & ~held) <= spare]
                for k in range(0, len(close), 20_000):
                    at = close[k : k + 20_000]
                    part = signs[at[:, None] + np.arange(size)]
                    mark = np.broadcast_to(self._marks[m], (len(at), WORD_SIGNS))
                    value = subsequence_kernel(part, mark) / np.sqrt(np.maximum(subsequence_kernel(part, part) * self._norms[m], 1e-12))
                    np.maximum.at(found, (owner[at], m), np.where(value >= LEAST_INSIDE, value, 0))

    def features(self, texts: pa.Array) -> np.ndarray:
        """Per text and landmark the logarithm of one plus all its words' similarities."""
        words, counts = split_words(texts)
        coded = words.dictionary_encode()
        names = coded.dictionary.to_pylist()
        if len(self._known) > REMEMBERED_WORDS:
            self._known.clear()
        new = [w for w in names if w not in self._known]
        for k in range(0, len(new), 50_000):
            part = new[k : k + 50_000]
            close = self.similarities([f"^{w}$" for w in without_signs(part)])
            some = close.any(axis=1)
            self._known.update((w, close[i] if some[i] else None) for i, w in enumerate(part))
        like = [self._known[w] for w in names]
        hot = np.fromiter((x is not None for x in like), bool, len(like))
        sums = np.zeros((len(texts), len(self.landmarks)), np.float64)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        at = np.flatnonzero(hot[codes]) if len(codes) else np.zeros(0, int)
        if len(at):
            owner = np.searchsorted(np.cumsum(counts), at, side="right")
            np.add.at(sums, owner, np.stack([like[c] for c in codes[at]]))
        return np.log1p(sums)

    def score(self, texts: pa.Array) -> np.ndarray:
        """The chance of being toxic, 0 to 1, for each text."""
        if not self.landmarks:
            return np.full(len(texts), 1 / (1 + np.exp(-self.offset)))
        margin = self.features(texts) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words in lower case without outer ASCII signs, and how many each text has.

    Three or more single letters in a row, as in a spelled-out insult, are one word.
    """
    split = pc.ascii_split_whitespace(pc.utf8_lower(texts.fill_null("")))
    counts = pc.list_value_length(split).to_numpy(zero_copy_only=False)
    words = pc.utf8_trim(split.flatten(), _TRIM)
    single = pc.equal(pc.utf8_length(words), 1).to_numpy(zero_copy_only=False)
    single = np.concatenate(([False], single, [False]))
    edges = np.flatnonzero(single[1:] != single[:-1]).reshape(-1, 2)
    edges = edges[edges[:, 1] - edges[:, 0] >= 3]
    if len(edges):
        ends = set(np.cumsum(counts).tolist())
        replaced, made = np.zeros(len(words), bool), []
        for first, last in edges.tolist():
            replaced[first:last] = True
            spelled = words[first:last].to_pylist()
            start = 0
            for k in range(1, len(spelled) + 1):  # a run does not go beyond its text
                if first + k in ends or k == len(spelled):
                    made += ["".join(spelled[start:k]), *[""] * (k - start - 1)]
                    start = k
        words = pc.replace_with_mask(words, pa.array(replaced), pa.array(made, words.type))
    return words, counts


def _beginnings(words: list[str]) -> set[str]:
    """Whole words, and the beginnings of longer ones."""
    found = set()
    for word in set(words):
        if 3 < len(word) < 30:
            found.add(f"^{word}$"[:WORD_SIGNS])
            found.update(f"^{word[:k]}" for k in range(4, min(len(word), WORD_SIGNS - 1)))
    return found


def choose_landmarks(rows: list[tuple[str, int]], most: int = LANDMARKS) -> list[str]:
    """Word beginnings that most toxic texts without a landmark so far have, and few others."""
    holders: tuple[defaultdict[str, set[int]], defaultdict[str, set[int]]] = (defaultdict(set), defaultdict(set))
    words, counts = split_words(pa.array([text for text, _ in rows], pa.string()))
    ends = np.cumsum(counts).tolist()
    for k, (_, label) in enumerate(rows):
        for part in _beginnings(without_signs(words[ends[k] - int(counts[k]) : ends[k]].to_pylist())):
            holders[label][part].add(k)
    total = [max(1, sum(label == y for _, label in rows)) for y in (0, 1)]
    useful = {p: len(holders[0].get(p, ())) / total[0] for p, held in holders[1].items() if len(held) >= max(2, total[1] / 100)}
    useful = {p: share for p, share in useful.items() if len(holders[1][p]) / total[1] > 4 * share}
    chosen: list[str] = []
    covered: Counter[int] = Counter()
    while useful and len(chosen) < most:
        # A text that has landmarks already counts for less with each.
        gain = {p: sum(0.3 ** covered[k] for k in holders[1][p]) / total[1] - 2 * share for p, share in useful.items()}
        best = max(gain, key=lambda p: (gain[p], len(p), p))
        if gain[best] <= 0:
            break
        chosen.append(best)
        covered.update(holders[1][best])
        useful = {p: s for p, s in useful.items() if p != best and gain[p] > 0 and not best.startswith(p)}
    return chosen


def train_toxicity_model(rows: list[tuple[str, int]], toxic_share: float | None = None) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs. Without toxic pairs every score is low.

    toxic_share is the share of toxic texts among all, if the pairs have another.
    """
    landmarks = choose_landmarks(rows)
    if not landmarks:
        return ToxicityModel([])
    model = ToxicityModel(landmarks)
    texts, labels = pa.array([t for t, _ in rows]), np.array([y for _, y in rows])
    held = model.features(texts)
    between = subsequence_kernel(np.repeat(model._marks, len(landmarks), 0), np.tile(model._marks, (len(landmarks), 1)))
    between = between.reshape(len(landmarks), -1) / np.sqrt(np.outer(model._norms, model._norms))
    values, vectors = np.linalg.eigh(between.astype(np.float64))
    whiten = vectors / np.sqrt(np.maximum(values, 0.05)) @ vectors.T
    points, sign = held @ whiten, np.where(labels > 0, 1.0, -1.0)
    weights, bias = np.zeros(len(landmarks)), -1.0
    step = 1 / (1e-3 + 2 * np.mean((points**2).sum(axis=1) + 1))
    for _ in range(3000):  # squared hinge loss, which is smooth
        short = np.maximum(0, 1 - sign * (points @ weights + bias)) * sign
        weights += step * (2 * short @ points / len(sign) - 1e-3 * weights)
        bias += step * 2 * short.mean()
    margin = points @ weights + bias
    slope, offset = 1.0, 0.0
    for _ in range(50):  # Newton's steps on the logistic loss, held back a little
        p = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -30, 30)))
        w, error = p * (1 - p) + 1e-6, labels - p
        hessian = np.array([[w @ margin**2, w @ margin], [w @ margin, w.sum()]]) + np.eye(2)
        more = np.linalg.solve(hessian, [error @ margin - 0.01 * slope, error.sum()])
        slope, offset = slope + more[0], offset + more[1]
    if toxic_share and labels.mean() < 1:
        odds = lambda share: np.log(share / (1 - share))
        offset += odds(min(toxic_share, 0.999)) - odds(labels.mean())
    return ToxicityModel(landmarks, whiten @ weights, float(bias), float(slope), float(offset))


def learn_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, id: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Train on a bounded sample of the labelled documents that learn selects.

    learn is a condition on rows of labels; others influence nothing. The sample
    is drawn from labels before any text is looked up, so texts are not shuffled.
    """
    marked = labels.filter(learn).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    counts = {r.label: r["count"] for r in marked.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) / (1 << 20)
    chance = F.when(F.col("label") == 1, DOCS_PER_LABEL / counts.get(1, 1)).otherwise(DOCS_PER_LABEL / counts.get(0, 1))
    sample = marked.filter(draw < chance).transform(stored)
    known = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).filter(F.length("text") <= TRAINING_CHARS)
    rows = known.join(sample, "id").collect()
    rows.sort(key=lambda r: (str(r.id), r.text, r.label))
    return train_toxicity_model([(r.text, r.label) for r in rows], counts.get(1, 0) / max(1, sum(counts.values())))


def _scorer(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch, run_bytes=RUN_BYTES):
                yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(shared.value.score(run.column("text")))], ["id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: id, score (0 to 1), predicted (1 from a score of 0.5).

    Null and empty texts get the score of a text without any word. Long texts
    are read whole; repeated rows get the same score each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
    scored = rows.mapInArrow(_scorer(shared), f"id {rows.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
