"""Text quality by a byte-level convolutional network.

A text's UTF-8 bytes are cut into overlapping chunks that cover all of it. Learned filters slide
over each chunk, and each filter's strongest response in the chunk is kept. The mean, least
and greatest of these over the chunks, with the text's length, give one probability.
The network is written in numpy and small enough to train on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.labels import labelled_sample

CHUNK = 1024
STEP = 896
# The network trains on at most so many whole texts of each label.
SAMPLE_PER_LABEL = 1000
# Chunks that pass through the filters at a time; bounds the memory that a long text takes.
SLICE = 64
# Filters are two groups wide and move by one group of bytes.
GROUP = 4


def chunks(text: str | None) -> np.ndarray:
    """The text's bytes in rows of ``CHUNK``; the last row ends with the text, and a shorter
    text is filled up with zeros."""
    data = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    if len(data) <= CHUNK:
        return np.pad(data, (0, CHUNK - len(data)))[None]
    starts = np.append(np.arange(0, len(data) - CHUNK, STEP), len(data) - CHUNK)
    return np.lib.stride_tricks.sliding_window_view(data, CHUNK)[starts]


class ByteNet:
    def __init__(self, filters: int = 32, width: int = 8, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        size = GROUP * width

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype(np.float32)

        self.weights = {
            "embed": normal(256, width, scale=0.5),
            "first": normal(size, filters, scale=size ** -0.5),
            "second": normal(size, filters, scale=size ** -0.5),
            "out": np.zeros(3 * filters + 2, dtype=np.float32),
        }

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, and where it is."""
        w, pooled, where = self.weights, [], []
        for at in range(0, len(rows), SLICE):
            groups = w["embed"][rows[at:at + SLICE]].reshape(
                -1, CHUNK // GROUP, len(w["first"]))
            sums = (groups @ w["first"])[:, :-1] + (groups @ w["second"])[:, 1:]
            pooled.append(np.tanh(sums.max(axis=1) / 4))
            where.append(sums.argmax(axis=1))
        return np.concatenate(pooled), np.concatenate(where)

    @staticmethod
    def combine(pooled: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """One row per text from the rows of its chunks."""
        count = np.diff(np.append(starts, len(pooled)))[:, None]
        return np.hstack([
            np.add.reduceat(pooled, starts) / count, np.minimum.reduceat(pooled, starts),
            np.maximum.reduceat(pooled, starts), np.log1p(sizes)[:, None] / 10,
            np.ones((len(starts), 1))]).astype(np.float32)

    def score(self, texts: Iterable[str | None]) -> Iterator[float]:
        """The probability of label 1 for each text."""
        for text in texts:
            pooled, _ = self.respond(chunks(text))
            size = np.array([len(text or "")])
            logit = self.combine(pooled, np.array([0]), size) @ self.weights["out"]
            yield float(1 / (1 + np.exp(-np.clip(logit[0], -30, 30))))

    def train(self, texts: list[np.ndarray], sizes: np.ndarray, labels: np.ndarray,
              epochs: int = 6, batch: int = 32, rate: float = 0.01, seed: int = 7) -> None:
        """Fit to texts given as rows of chunks, by Adam on the logistic loss."""
        rng, w = np.random.default_rng(seed), self.weights
        moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
        step, n = 0, w["first"].shape[1]
        share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6),
                         0.5 / max(1 - labels.mean(), 1e-6))
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for at in range(0, len(order), batch):
                chosen = order[at:at + batch]
                rows = np.concatenate([texts[i] for i in chosen])
                counts = np.array([len(texts[i]) for i in chosen])
                starts = np.append(0, np.cumsum(counts)[:-1])
                owner = np.repeat(np.arange(len(chosen)), counts)
                pooled, where = self.respond(rows)
                x = self.combine(pooled, starts, sizes[chosen])
                error = 1 / (1 + np.exp(-np.clip(x @ w["out"], -30, 30))) - labels[chosen]
                error = (error * share[chosen] / len(chosen)).astype(np.float32)
                grads = {"out": x.T @ error + 1e-4 * w["out"]}

                # Back through the means and the chunks that gave least and greatest, which share
                # their part when several are equal.
                back = error[:, None] * w["out"][None, :3 * n]
                flow = (back[:, :n] / counts[:, None])[owner]
                for k in (1, 2):
                    part = slice(k * n, (k + 1) * n)
                    extreme = (pooled == x[owner, part]).astype(np.float32)
                    flow += back[owner, part] * extreme / np.add.reduceat(extreme, starts)[owner]
                flow *= (1 - pooled ** 2) / 4
                # Back to the bytes under each filter's strongest response.
                grads["embed"] = np.zeros_like(w["embed"])
                for name, shift in (("first", 0), ("second", 1)):
                    places = (where + shift)[:, :, None] * GROUP + np.arange(GROUP)
                    seen = rows[np.arange(len(rows))[:, None, None], places]
                    inputs = w["embed"][seen].reshape(len(rows), n, -1)
                    grads[name] = np.einsum("rf,rfs->sf", flow, inputs)
                    down = (flow[:, :, None] * w[name].T[None]).reshape(*seen.shape, -1)
                    np.add.at(grads["embed"], seen.ravel(), down.reshape(-1, down.shape[-1]))
                step += 1
                for name, grad in grads.items():
                    mean, square = moments[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.001 * (grad ** 2 - square)
                    w[name] -= (rate * (mean / (1 - 0.9 ** step))
                                / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
                                ).astype(np.float32)


def fit_quality(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id",
                text_col: str = "text") -> ByteNet:
    """Train a network on at most ``per_label`` documents of each label, on all of each text."""
    rows = labelled_sample(docs, labels, label_col, per_label, id_col, text_col).collect()
    rows.sort(key=lambda r: (r["id"], r["text"] or ""))
    net = ByteNet()
    if rows:
        net.train([chunks(r["text"]) for r in rows], np.array([len(r["text"] or "") for r in rows]),
                  np.array([r["label"] for r in rows], dtype=np.float32))
    return net


def score_quality(docs: DataFrame, net: ByteNet, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that each whole text has label 1.

    Null and empty texts are scored like any other, as a text of no bytes. A network without
    training data gives 0.5.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shipped.value.score(texts)), dtype="float64")

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))
