"""Extract the main text of web pages with a linear-chain conditional random field.

A page is a chain of leaf blocks. Features of a block are the elements and class
names around it and the shape of its text; neighbours influence each other
through transition weights. The field is trained on labelled pages, and the most
likely labels of a page's blocks are found by Viterbi's algorithm.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.llm.labelled_pages import MARK, labelled_pages
from vintagelens.llm.page_blocks import Block, page_blocks

TRAINING_PAGES = 400
EPOCHS = 4


def block_features(block: Block, blocks: int, place: int) -> list[str]:
    """Names of all features that a block has."""
    text = block.text
    found = [f"in {name}" for name in block.around]
    found.append(f"is {block.tag}")
    found.append(f"length {len(text).bit_length()}")
    found.append(f"linked {4 * block.linked // len(text)}")
    found.append("ends a sentence" if text[-1] in ".!?\"'" else "ends openly")
    if place == 0 or place == blocks - 1:
        found.append("first" if place == 0 else "last")
    return found


@dataclass
class BlockField:
    """Weights of a field with labels 0 (other) and 1 (article).

    weights has per feature what it adds for label 1 over label 0; steps has
    the weight of going from one label to the next.
    """

    weights: dict[str, float]
    steps: np.ndarray

    def labels(self, blocks: list[Block]) -> list[int]:
        """The most likely labels of a page's blocks."""
        (stay0, to1), (to0, stay1) = self.steps.tolist()
        best0 = best1 = 0.0
        back: list[tuple[int, int]] = []
        for k, block in enumerate(blocks):
            value = sum(self.weights.get(f, 0.0) for f in block_features(block, len(blocks), k))
            if k:
                from0, from1 = (best0 + stay0 < best1 + to0), (best0 + to1 < best1 + stay1)
                back.append((int(from0), int(from1)))
                best0, best1 = max(best0 + stay0, best1 + to0), max(best0 + to1, best1 + stay1)
            best1 += value
        label = int(best1 > best0)
        found = [label] if blocks else []
        for choice in reversed(back):
            label = choice[label]
            found.append(label)
        return found[::-1]

    def main_text(self, page: str | None) -> str:
        """The article blocks in order, with an empty line between them."""
        blocks = page_blocks(page)
        return "\n\n".join(b.text for b, label in zip(blocks, self.labels(blocks), strict=True) if label)


def _chances(values: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginal chances of label 1 per block, and expected transitions, by forward and backward sums."""
    n = len(values)
    local = np.exp(np.stack((np.zeros(n), np.clip(values, -30, 30)), axis=1))
    move = np.exp(steps)
    ahead, behind = np.empty((n, 2)), np.ones((n, 2))
    ahead[0] = local[0] / local[0].sum()
    for k in range(1, n):
        ahead[k] = (ahead[k - 1] @ move) * local[k]
        ahead[k] /= ahead[k].sum()
    for k in range(n - 2, -1, -1):
        behind[k] = move @ (local[k + 1] * behind[k + 1])
        behind[k] /= behind[k].sum()
    both = ahead * behind
    pairs = ahead[:-1, :, None] * move * (local[1:] * behind[1:])[:, None, :]
    return both[:, 1] / both.sum(axis=1), (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) if n > 1 else np.zeros((2, 2))


def train_block_field(pages: list[str], epochs: int = EPOCHS, seed: int = 0) -> BlockField:
    """Fit by stochastic gradient ascent on pages whose article blocks start with MARK."""
    numbers: dict[str, int] = {}
    chains = []
    for page in pages:
        blocks = page_blocks(page)
        truth = np.array([b.text.startswith(MARK) for b in blocks], int)
        for b in blocks:
            b.text = b.text.replace(MARK, "") or "."
        features = [np.array([numbers.setdefault(f, len(numbers)) for f in block_features(b, len(blocks), k)]) for k, b in enumerate(blocks)]
        if blocks:
            chains.append((features, truth))
    weights, steps = np.zeros(len(numbers)), np.zeros((2, 2))
    rng = np.random.default_rng(seed)
    for epoch in range(epochs):
        rate = 0.2 / (1 + epoch)
        for k in rng.permutation(len(chains)):
            features, truth = chains[k]
            owner = np.repeat(np.arange(len(features)), [len(f) for f in features])
            flat = np.concatenate(features)
            chance, expected = _chances(np.bincount(owner, weights[flat], len(features)), steps)
            np.add.at(weights, flat, rate * (truth - chance)[owner])
            seen = np.zeros((2, 2))
            np.add.at(seen, (truth[:-1], truth[1:]), 1)
            steps += rate * 0.2 * (seen - expected)
            weights *= 1 - 1e-4 * rate
    return BlockField({name: float(weights[k]) for name, k in numbers.items()}, steps)


def _extractor(shared: object) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = [shared.value.main_text(page.as_py()) for page in part.column("html")]
                columns = [part.column("id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "url", "text", "n_chars"])

    return extract


def extract_main_text(pages: DataFrame, field: BlockField | None = None, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Per page: id, url, text, n_chars (code points).

    text has the article without menus, headers, footers, sidebars, notices,
    adverts, forms and reader comments. Pages that are null, empty or without
    article text have an empty text. Pages are read whole, however long;
    repeated rows get the same text each.
    """
    shared = pages.sparkSession.sparkContext.broadcast(field or train_block_field(labelled_pages(TRAINING_PAGES)))
    rows = pages.select(F.col(id).alias("id"), F.col(url).alias("url"), F.col(html).alias("html"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_extractor(shared), f"id {kind}, url string, text string, n_chars long").withColumnRenamed("id", id)
