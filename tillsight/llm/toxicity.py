"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Text is folded first: letters of other scripts that look Latin, and digits that stand for
letters, become plain letters, and punctuation becomes spaces. The lexicon holds a few
insults with their weights and the words and word beginnings that mark the labelled toxic
documents. Hits inside exception phrases don't count. The weights found, set
against the text's length, give a probability.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.labels import labelled_sample

# Insults that count without any training data.
INSULTS = {
    "idiot": 3.0, "moron": 3.0, "scum": 3.0, "stupid": 2.0, "worthless": 2.0, "pathetic": 2.0,
    "disgusting": 2.0, "loser": 2.0, "trash": 1.5, "clown": 1.5,
}
# Harmless phrases that hold a listed word.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "loser bracket")
# Cyrillic and Greek letters that look like Latin ones, and the Latin letters.
LOOKALIKES = "аеорсухікѕјԁοανερτι", "aeopcyxiksjdoavepti"
# Digits written for letters.
DIGITS = "013457", "oieast"

# The lexicon is learned from at most so many labelled documents of each label.
SAMPLE_PER_LABEL = 2000
PREFIX_CHARS = range(3, 9)
LEXICON_SIZE = 5000

_FOLD = {i: " " for i in range(128) if not chr(i).isalnum()} | str.maketrans(
    LOOKALIKES[0] + DIGITS[0], LOOKALIKES[1] + DIGITS[1])
_SYMBOL_IN_WORD = re.compile(r"(?<=[^\W_])[@$](?=[^\W_])")


def fold(text: str | None) -> str:
    """Lower case, plain letters, one space around and between words."""
    text = (text or "").lower()
    if "$" in text or "@" in text:
        text = _SYMBOL_IN_WORD.sub(lambda m: "a" if m[0] == "@" else "s", text)
    return f" {' '.join(text.translate(_FOLD).split())} "


@dataclass
class ToxicityModel:
    """``lexicon`` maps words (ending in a space) and word beginnings to weights."""

    lexicon: dict[str, float] = field(default_factory=lambda: {
        f"{w} ": v for w, v in INSULTS.items()} | INSULTS)
    slope: tuple[float, float, float] = (-3.0, 6.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.lexicon.items():
            found.add_word(f" {term}", (len(term), weight))
        for phrase in EXCEPTIONS:
            found.add_word(f" {fold(phrase).strip()} ", (len(phrase) + 1, None))
        found.make_automaton()
        return found

    def features(self, texts: Iterable[str | None]) -> Iterator[tuple[float, float]]:
        """Weight found per word, and in all, on a logarithmic scale.

        Of the terms that match at the start of a word the longest counts, so a harmless word
        can be listed beside a toxic beginning. Words of an exception phrase count nothing.
        """
        matches = self.automaton()
        for text in texts:
            folded = fold(text)
            longest: dict[int, tuple[int, float]] = {}
            quiet: list[tuple[int, int]] = []
            for end, (size, weight) in matches.iter(folded):
                start = end - size + 1
                if weight is None:
                    quiet.append((start, end))
                elif size > longest.get(start, (0,))[0]:
                    longest[start] = (size, weight)
            for low, high in quiet:
                for start in [s for s in longest if low <= s < high]:
                    del longest[start]
            total = max(0.0, sum(w for _, w in longest.values()))
            yield 10 * total / (folded.count(" ") + 20), math.log1p(total)

    def score(self, texts: Iterable[str | None]) -> Iterator[float]:
        bias, dense, much = self.slope
        for density, total in self.features(texts):
            yield 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + dense * density + much * total))))


def word_terms(text: str | None) -> set[str]:
    """The distinct words of a text, each with a space at its end, and their beginnings."""
    return {t for w in set(fold(text).split())
            for t in (f"{w} ", *(w[:k] for k in PREFIX_CHARS if k <= len(w)))}


def learn_lexicon(counts: Iterable[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Weights from (term, toxic documents, clean documents with it).

    A term's weight is the lower 95 % bound of its log odds, so that chance finds among many
    rare words weigh nothing. Terms that are at least three times as common in toxic
    documents are kept, and so are common words that only begin like one.
    """
    weight, kept = {}, {}
    for term, a, b in counts:
        weight[term] = math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
        sure = weight[term] - 1.64 * math.sqrt(1 / (a + 0.5) + 1 / (b + 0.5))
        if sure >= math.log(3):
            kept[term] = sure
    harmless = {t: 0.0 for t, w in weight.items() if t.endswith(" ") and w < math.log(2)
                and any(t[:k] in kept for k in PREFIX_CHARS)}
    return kept | harmless


def fit_slope(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, lightly held towards zero."""
    x = np.hstack([np.ones((len(x), 1)), x])
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hold = np.diag([1e-3, 1e-2, 1e-2])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + hold, x.T @ (p - y) + hold @ w)
    return tuple(w.tolist())


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_col: str = "toxic",
                 per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id",
                 text_col: str = "text") -> ToxicityModel:
    """Learn lexicon and scale from at most ``per_label`` documents of each label.

    One half of the sample gives the terms, the other the scale. With fewer than two documents of
    either label the built-in insults and scale stay.
    """
    @F.pandas_udf("array<string>")
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(word_terms(t)), na_action=None)

    sample = labelled_sample(docs, labels, label_col, per_label, id_col, text_col).withColumn(
        "half", F.crc32(F.col("id").cast("string").cast("binary")).bitwiseAND(64) > 0)
    sizes = {(r["half"], r["label"]): r["count"]
             for r in sample.groupBy("half", "label").count().collect()}
    if len(sizes) < 4:
        return ToxicityModel()
    hit = F.sum(F.col("label"))
    counts = (sample.filter("half").select("label", F.explode(terms("text")).alias("term"))
              .groupBy("term").agg(hit.alias("toxic"), (F.count(F.lit(1)) - hit).alias("clean"))
              .filter("toxic + clean >= 4").filter("toxic > 0")
              .orderBy(F.desc("toxic"), "term").limit(LEXICON_SIZE * 4))
    learned = learn_lexicon([tuple(r) for r in counts.collect()],
                            sizes[True, 1], sizes[True, 0])
    model = ToxicityModel()
    strongest = sorted(learned.items(), key=lambda t: (-t[1], t[0]))[:LEXICON_SIZE]
    model.lexicon = dict(strongest) | model.lexicon
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([list(f) for f in shipped.value.features(texts)], dtype="object")

    rows = sample.filter("NOT half").select("label", features(F.coalesce("text", F.lit(""))).alias("x"))
    rows = rows.collect()
    model.slope = fit_slope(np.array([r["x"] for r in rows]), np.array([r["label"] for r in rows]))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text",
                   score_col: str = "score") -> DataFrame:
    """``docs`` with ``score_col``, the probability that each whole text is toxic. Null and empty
    texts are scored as texts without hits."""
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(list(shipped.value.score(texts)), dtype="float64")

    return docs.withColumn(score_col, score(F.coalesce(F.col(text_col), F.lit(""))))
