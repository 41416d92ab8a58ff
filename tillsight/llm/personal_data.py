"""Find personal data in text, by fixed formats and by weak supervision.

Four kinds have a format that settles them: e-mail and IP addresses, payment card numbers and
international phone numbers. Other kinds are only likely: numbers written like a phone number
without its country code, credentials and people's names. Three labelers vote on each such
candidate: a strict pattern, a list of known forms, and the words before it. How far each labeler
can be trusted is estimated by expectation-maximisation from how their votes agree over the whole
corpus. The labels that this gives train a classifier on the candidates' shapes and votes,
which decides.

Votes and shapes are few, so the corpus is reduced to one count for each combination.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.session import new_state_dir

FORMATS = ("email", "ip", "card", "phone")
LIKELY = ("local_phone", "credential", "person")

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# Possessive repeats and the look-behind keep a long run of digits from being read again
# from each of its digits; what matches stays the same.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Common given names. They vote for a name and also propose one wherever they stand before another.
_GIVEN = (r"(?:James|Mary|John|Maria|Robert|Anna|Michael|Linda|David|Laura|Peter|"
          r"Sarah|Thomas|Julia|Carlos|Sofia|Pierre|Marie|Hans|Eva)\b")
_NAME = r"[A-ZÀ-ÖØ-Þ](?:[^\W\d_]|['’-](?=[^\W\d_]{2}))+"

# A candidate is the pattern's group, or all of a match without one.
_CANDIDATES = {
    "local_phone": re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[ -][0-9]{3,4}[ -][0-9]{3,4}(?![\w-])"),
    "credential": re.compile(
        r"(?<![A-Za-z0-9_])(?=[A-Za-z0-9_]*[0-9])(?=[A-Za-z0-9_]*[A-Za-z])[A-Za-z0-9_]{16,}+"),
    "person": re.compile(rf"\b(?:(?:Mr|Ms|Mrs|Dr)\. |[Nn]ame is |(?={_GIVEN} {_NAME}))"
                         rf"({_NAME}(?: {_NAME})*)"),
}
_STRICT = {
    "local_phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}"),
    "credential": re.compile(r"[0-9a-f]{16,}|[A-Z0-9]{16,}|[a-z]{2,4}_[A-Za-z0-9]{16,}"),
    "person": re.compile(rf"{_NAME}(?: {_NAME})+"),
}
# Known forms: toll-free and test numbers, prefixes of issued keys, given names.
_KNOWN = {
    "local_phone": re.compile(r"\(?(?:800|888|877|866|555)\b"),
    "credential": re.compile(r"AKIA|ASIA|ghp_|gho_|sk_|pk_|xox"),
    "person": re.compile(_GIVEN),
}
_CUES = {
    "local_phone": re.compile(r"call|phone|tel|mobile|contact|fax", re.I),
    "credential": re.compile(r"passw|token|secret|api.?key|credential", re.I),
    "person": re.compile(r"dear|name|contact|patient|client|sincerely", re.I),
}
_AGAINST = re.compile(r"version|isbn|invoice|order|total|price|commit|checksum|sha|md5|chapter", re.I)
CONTEXT_CHARS = 40
LABELERS = 3


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``local@label.label``, leftmost first, found from their @ signs so that long
    words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the four kinds with a fixed format; ends are exclusive."""
    found = [(*span, "email") for span in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(*m.span(), "ip") for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p or 0) <= 255
                         for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((*m.span(), "card"))
        if "+" in text:
            found += [(*m.span(), "phone") for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], FORMATS.index(s[2])))


def likely_spans(text: str, taken: list[tuple[int, int, str]]) -> Iterator[tuple[int, int, str, int]]:
    """Candidates of the other kinds outside ``taken``, each with a number that stands for
    its kind, votes and length."""
    digits = _DIGIT.search(text) is not None
    for k, kind in enumerate(LIKELY):
        if kind != "person" and not digits:
            continue
        at, n = 0, len(taken)
        for m in _CANDIDATES[kind].finditer(text):
            (start, end), found = m.span(m.lastindex or 0), m[m.lastindex or 0]
            while at < n and taken[at][1] <= start:
                at += 1
            if at < n and taken[at][0] < end:
                continue
            before = text[max(0, start - CONTEXT_CHARS):start]
            votes = (
                2 if _STRICT[kind].fullmatch(found) else 0,
                2 if _KNOWN[kind].match(found) else 1,
                2 if _CUES[kind].search(before) else 0 if _AGAINST.search(before) else 1)
            length = min(3, len(found) // 12)
            yield start, end, kind, (((k * 3 + votes[0]) * 3 + votes[1]) * 3 + votes[2]) * 4 + length


def decode_patterns(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kinds, votes (-1 against, 0 silent, 1 for) and lengths of pattern numbers."""
    length, rest = patterns % 4, patterns // 4
    votes = np.stack([rest // 9 % 3, rest // 3 % 3, rest % 3], axis=1) - 1
    return rest // 27, votes, length


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability that each row of votes marks personal data.

    Each labeler has, for true and for false candidates, its own chances of voting for, against
    or not at all. These start from labelers that are right more often than not, and are
    then fitted to the counted votes by expectation-maximisation.
    """
    prior = 0.5
    chance = np.empty((2, LABELERS, 3))
    chance[1], chance[0] = (0.2, 0.3, 0.5), (0.5, 0.3, 0.2)
    which = np.arange(LABELERS)
    truth = np.full(len(votes), 0.5)
    for _ in range(rounds):
        yes = np.log(prior) + np.log(chance[1][which, votes + 1]).sum(axis=1)
        no = np.log(1 - prior) + np.log(chance[0][which, votes + 1]).sum(axis=1)
        truth = 1 / (1 + np.exp(np.clip(no - yes, -30, 30)))
        prior = float(np.clip((truth @ counts + 1) / (counts.sum() + 2), 0.01, 0.99))
        for side, weight in ((1, truth * counts), (0, (1 - truth) * counts)):
            for vote in range(3):
                # The start values count as ten candidates.
                start = ((0.5, 0.3, 0.2), (0.2, 0.3, 0.5))[side][vote]
                chance[side, :, vote] = (weight @ (votes == vote - 1) + 10 * start) / (weight.sum() + 10)
    return truth


def accepted_patterns(patterns: np.ndarray, counts: np.ndarray) -> list[int]:
    """Train the span classifier, a logistic regression on kind, votes and length, on the
    estimated labels, and return the patterns that it accepts."""
    if not len(patterns):
        return []
    kinds, votes, lengths = decode_patterns(patterns)
    truth = np.empty(len(patterns))
    for kind in np.unique(kinds):
        here = kinds == kind
        truth[here] = estimate_labels(votes[here], counts[here])
    x = np.hstack([np.eye(len(LIKELY))[kinds], votes, np.eye(4)[lengths]])
    weight, w = counts / counts.sum(), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hold = 1e-3 * np.eye(len(w))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + hold,
                             x.T @ (weight * (p - truth)) + hold @ w)
    return [int(p) for p, z in zip(patterns, x @ w) if z >= 0]


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The personal data in each whole text.

    Returns one row per input row: its id, ``fixed`` (spans of the kinds in ``FORMATS``) and
    ``likely`` (accepted spans of the kinds in ``LIKELY``, none of which overlap a fixed one).
    Spans are structs of ``start``, ``end`` (exclusive, in characters) and ``kind``, by start.
    Null and empty texts have none; repeated rows are each returned. Very long texts are read
    whole, and very long credentials and names are marked whole.
    """
    spark = docs.sparkSession
    span = "struct<start:int,end:int,kind:string>"

    @F.pandas_udf(f"fixed array<{span}>, likely array<{span[:-1]},pattern:int>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        fixed, likely = [], []
        for text in texts:
            spans = fixed_spans(text or "")
            fixed.append([{"start": s, "end": e, "kind": k} for s, e, k in spans])
            merged = sorted(spans)
            likely.append([{"start": s, "end": e, "kind": k, "pattern": p}
                           for s, e, k, p in likely_spans(text or "", merged)])
        return pd.DataFrame({"fixed": fixed, "likely": likely})

    path = f"{new_state_dir(spark, 'personal-data')}/spans"
    (docs.select(F.col(id_col), scan(F.coalesce(F.col(text_col), F.lit(""))).alias("spans"))
     .select(id_col, "spans.*").write.parquet(path))
    spans = spark.read.parquet(path)
    counts = (spans.select(F.explode("likely.pattern").alias("pattern"))
              .groupBy("pattern").count().orderBy("pattern").collect())
    accepted = accepted_patterns(np.array([r[0] for r in counts], dtype=int),
                                 np.array([r[1] for r in counts], dtype=float))
    chosen = F.array(*map(F.lit, accepted)).cast("array<int>")
    return spans.withColumn("likely", F.transform(
        F.array_sort(F.filter("likely", lambda s: F.array_contains(chosen, s["pattern"]))),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
