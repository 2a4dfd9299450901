"""Toxicity scores from a factorization machine over hashed terms.

The score adds a weight for each term to a weight for each pair of terms, and
a pair's weight is the product of two short learnt vectors.  So a pair that is
harmful only together, such as an insult and the mention of a group, counts,
even if that pair was rare in training.  Terms are the distinct words of a text
and the beginnings of its longer words, which carry over to unseen endings.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)


def term_hashes(word: str, buckets: int) -> set[int]:
    """Hash buckets of a word and of its beginnings."""
    return {xxh32_intdigest(t) % buckets for t in (word, *(f"{word[:n]}*" for n in STEMS if len(word) > n))}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class FactorizationMachine:
    """Second-order factorization machine over chosen hash buckets, seen or not in a text."""

    def __init__(self, buckets: int, chosen: np.ndarray, factors: int = 4):
        self.buckets, self.chosen = buckets, chosen
        self.bias = 0.0
        self.weights = np.zeros(len(chosen), np.float32)
        self.vectors = np.random.default_rng(7).normal(0, 0.01, (len(chosen), factors)).astype(np.float32)
        self._known: dict[str, tuple[int, ...]] = {}

    def logits(self, present: np.ndarray) -> np.ndarray:
        """``present``: one row of zeros and ones per text."""
        joint = present @ self.vectors
        return self.bias + present @ self.weights + 0.5 * (joint ** 2 - present @ self.vectors ** 2).sum(axis=1)

    def fit(self, present: np.ndarray, toxic: np.ndarray, steps: int = 250, rate: float = 0.05,
            toxic_weight: float = 3.0, decay: tuple[float, float] = (1e-5, 1e-4)) -> None:
        """Minimise weighted log loss by Adam over the whole (bounded) sample in every step.

        Toxic texts are rare, so each counts ``toxic_weight`` times.  ``decay``
        shrinks the weights and the vectors.
        """
        share = np.where(toxic > 0, toxic_weight, 1.0)
        share /= share.sum()
        params = [np.array([self.bias], np.float32), self.weights, self.vectors]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for step in range(1, steps + 1):
            self.bias, self.weights, self.vectors = float(params[0][0]), params[1], params[2]
            error = ((sigmoid(self.logits(present)) - toxic) * share).astype(np.float32)
            each = present.T @ error
            gradients = [np.array([error.sum()]), each + decay[0] * params[1],
                         present.T @ (error[:, None] * (present @ params[2])) - each[:, None] * params[2]
                         + decay[1] * params[2]]
            for p, g, (mean, square) in zip(params, gradients, moments):
                mean += 0.1 * (g - mean)
                square += 0.001 * (g * g - square)
                p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        self.bias, self.weights, self.vectors = float(params[0][0]), params[1], params[2]

    def score(self, texts: pd.Series) -> pd.Series:
        """Probability that each whole text is toxic."""
        place = {int(b): i for i, b in enumerate(self.chosen)}
        known, out = self._known, np.zeros(len(texts))
        for row, text in enumerate(texts):
            hits: set[int] = set()
            for word in set(WORD.findall(text.lower())) if text else ():
                found = known.get(word)
                if found is None:
                    if len(known) >= 500_000:  # the memory of words stays bounded
                        known.clear()
                    found = known[word] = tuple(place[b] for b in term_hashes(word, self.buckets) if b in place)
                if found:
                    hits.update(found)
            at = np.fromiter(hits, np.int64, len(hits))
            vectors = self.vectors[at].astype(float)
            out[row] = (self.bias + self.weights[at].sum()
                        + 0.5 * (vectors.sum(axis=0) ** 2 - (vectors ** 2).sum(axis=0)).sum())
        return pd.Series(sigmoid(out))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_known": {}}


def paired_terms(present: np.ndarray, toxic: np.ndarray, least: float = 64.0) -> np.ndarray:
    """Columns of ``present`` that tell the classes apart only together with another one.

    For each pair the toxic texts that hold both are compared with what the two terms
    lead to expect one by one.  ``least`` is the squared deviation, in units of its
    variance, that counts; it is high because there are so many pairs.
    """
    n, base = len(toxic), toxic.mean()
    each = present.sum(axis=0)
    rate = present.T @ toxic / np.maximum(each, 1)
    both = present.T @ present
    expected = np.clip(rate[:, None] + rate[None, :] - base, 0, 1)
    excess = present.T @ (present * toxic[:, None]) - both * expected
    variance = both * np.maximum(expected * (1 - expected), base * (1 - base)) + 1 / n
    apart = both < 0.9 * np.minimum(each[:, None], each[None, :])  # unlike a word and its beginning
    return np.flatnonzero(((excess ** 2 >= least * variance) & (both >= 3) & apart).any(axis=0))


def train(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str,
          sample_rows: int = 12_000, buckets: int = 1 << 20, terms: int = 1024,
          paired: int = 1024) -> FactorizationMachine:
    """Learn from about ``sample_rows`` labelled texts, picked by a hash of their id and read whole.

    Buckets that tell the classes apart best (chi-square over the sample, at
    least 10.8, at most ``terms`` of them) become the machine's inputs, and so do those
    of the ``paired`` most common ones that do so only in a pair.  Rows
    without an id, a text or a label teach nothing.  Without any such row every
    text scores one half.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("toxic")).dropna()
    rate = min(1.0, sample_rows / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(rate * 1_000_000))

    @F.pandas_udf("array<int>")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set().union(*(term_hashes(w, buckets) for w in set(WORD.findall(t.lower()))))))

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
            .join(F.broadcast(sample), "id")  # bounded by sample_rows
            .select("toxic", hashed("text").alias("terms")).toArrow())
    toxic = rows["toxic"].to_numpy()
    lists = rows["terms"].combine_chunks()
    terms_of, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
    row_of = np.repeat(np.arange(len(toxic)), sizes)
    seen = np.bincount(terms_of, minlength=buckets).astype(float)
    bad = np.bincount(terms_of, toxic[row_of], minlength=buckets)
    n, n_bad = max(len(toxic), 1), toxic.sum()
    spread = seen * (n - seen) * n_bad * (n - n_bad)
    chi = np.where(spread > 0, n * (n * bad - seen * n_bad) ** 2 / np.maximum(spread, 1), 0)
    chosen = np.argsort(-chi, kind="stable")[:terms]
    chosen = chosen[(chi[chosen] >= 10.8) & (seen[chosen] >= 3)]

    def texts_with(inputs: np.ndarray) -> np.ndarray:
        column = np.full(buckets, -1, np.int32)
        column[inputs] = np.arange(len(inputs))
        present = np.zeros((len(toxic), len(inputs)), np.float32)
        used = column[terms_of] >= 0
        present[row_of[used], column[terms_of[used]]] = 1
        return present

    if len(toxic):
        common = np.argsort(-seen, kind="stable")[:paired]
        common = common[seen[common] >= 3]
        chosen = np.union1d(chosen, common[paired_terms(texts_with(common), toxic.astype(np.float32))])
    machine = FactorizationMachine(buckets, np.sort(chosen))
    if len(toxic):
        machine.fit(texts_with(machine.chosen), toxic)
    return machine


def scored(docs: DataFrame, text_col: str, machine: FactorizationMachine) -> Column:
    """Probability, 0 to 1, that each whole text is toxic; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return shared.value.score(texts)

    return score(F.col(text_col))
