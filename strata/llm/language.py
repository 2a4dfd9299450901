"""Language identification by prediction by partial matching.

For each language a context tree over bytes is counted once and then frozen.  A
text costs, under a language, the exact number of bits that its tree needs to
code the text: each byte is coded by the longest context that has seen it, and
every longer context that has not is paid for with its escape probability.  The
language with the shortest code wins.  Text that is costly even under the best
language, for its length, is in none of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.text import GramTable, gram_windows

UNDETERMINED = "und"
# The cost of a text is its bits by its bytes and this many more, as the first few bytes say little.
SHORT = 40
LETTER = re.compile(r"[^\W\d_]")


class LanguageModel:
    """Frozen context trees of several languages, ``order`` bytes deep."""

    def __init__(self, languages: list[str], order: int, grams: np.ndarray, counts: np.ndarray):
        """``grams``: distinct runs of ``order + 1`` bytes; ``counts``: one column per language."""
        self.languages, self.order = languages, order
        if not languages:
            return
        by_length = [(grams, counts)]
        for length in range(order, 0, -1):  # shorter runs are the ends of longer ones
            keys, at = np.unique(by_length[-1][0] & np.uint64((1 << 8 * length) - 1), return_inverse=True)
            total = np.zeros((len(keys), len(languages)))
            np.add.at(total, at, by_length[-1][1])
            by_length.append((keys, total))
        self.levels = []
        shorter = np.full((256, len(languages)), 8.0)  # below the tree every byte is equally likely
        find_shorter = lambda keys: keys.astype(np.int64)
        for depth, (keys, seen) in enumerate(reversed(by_length)):
            contexts, at = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, distinct = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, at, seen)
            np.add.at(distinct, at, seen > 0)
            escape = np.log2((total + distinct) / np.maximum(distinct, 1), where=total > 0,
                             out=np.zeros_like(total))
            below = keys & np.uint64((1 << 8 * max(depth, 1)) - 1)
            code = np.where(seen > 0, np.log2((total + distinct)[at] / np.maximum(seen, 1)
                                              + (total[at] == 0)),
                            escape[at] + shorter[find_shorter(below)])
            table = GramTable(keys)
            self.levels.append((table, code.astype(np.float32), GramTable(contexts), escape.astype(np.float32)))
            shorter, find_shorter = code, table.find

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of every text (rows) under every language (columns)."""
        out = np.zeros((len(texts), len(self.languages)))
        for grams, rows, starts in gram_windows(texts, self.order):
            cost = np.zeros((len(grams), len(self.languages)), np.float32)
            todo = np.arange(len(grams))
            for depth in range(self.order, -1, -1):
                table, code, contexts, escape = self.levels[depth]
                at = table.find(grams)
                known = at >= 0
                cost[todo[known]] += code[at[known]]
                todo, grams = todo[~known], grams[~known]
                if not len(todo):
                    break
                at = contexts.find(grams >> np.uint64(8))
                cost[todo[at >= 0]] += escape[at[at >= 0]]
                grams = grams & np.uint64((1 << 8 * max(depth, 1)) - 1)
            else:
                cost[todo] += 8
            out[rows] += np.add.reduceat(cost, starts, axis=0, dtype=np.float64)
        return out

    def predict(self, texts: pd.Series) -> pd.DataFrame:
        """Language, its probability if each is equally likely beforehand, and the cost of the text (``SHORT``)."""
        if not self.languages:
            return pd.DataFrame({"language": UNDETERMINED, "probability": 0.0, "cost": 0.0}, index=range(len(texts)))
        spoken = texts.map(lambda t: bool(t) and LETTER.search(t) is not None).to_numpy(bool)
        data = [t.encode() if ok else b"" for t, ok in zip(texts, spoken)]
        bits = self.bits(data)
        best = bits.argmin(axis=1)
        share = 1 / np.exp2(np.minimum(0, bits.min(axis=1)[:, None] - bits)).sum(axis=1)
        return pd.DataFrame({"language": np.where(spoken, np.array(self.languages, object)[best], UNDETERMINED),
                             "probability": np.where(spoken, share, 0.0),
                             "cost": bits.min(axis=1) / (np.array([len(d) for d in data]) + SHORT)})


def train(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, order: int = 3) -> LanguageModel:
    """Count context trees over the whole texts of all labelled rows.

    Rows without text or language teach nothing, and ``id_col`` is no input.  What reaches the
    driver are the distinct runs of ``order + 1`` bytes with their counts; new ones become rare as
    texts are added.  If no row is labelled, the model knows no language and calls every text ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    languages = sorted(r["lang"] for r in rows.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], order, np.zeros(0, np.uint64), np.zeros((0, 0)))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for grams, _, _ in gram_windows([t.encode() for t in texts], order):
                    keys, n = np.unique(grams, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": keys.astype(np.int64), "n": n})

    counted = (rows.mapInPandas(count, "lang string, gram long, n long")
               .groupBy("gram", "lang").agg(F.sum("n").alias("n")).toPandas())
    grams, at = np.unique(counted["gram"].to_numpy(np.int64).astype(np.uint64), return_inverse=True)
    counts = np.zeros((len(grams), len(languages)))
    counts[at, np.searchsorted(languages, counted["lang"].to_numpy(object).astype(str))] = counted["n"]
    return LanguageModel(languages, order, grams, counts)


def usual_cost(labelled: DataFrame, id_col: str, text_col: str, lang_col: str, model: LanguageModel,
               margin: float = 1.25) -> float:
    """The greatest cost of a text in a known language: ``margin`` times what 999 of 1000 labelled texts stay below.

    Takes all of ``labelled``, texts from which ``model`` has not learned; ``id_col`` is no input.
    Infinite if there are none.
    """
    texts = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    cost = texts.select(predicted(texts, text_col, model)["cost"].alias("c")).agg(F.percentile_approx("c", 0.999, 10_000)).first()[0]
    return float("inf") if cost is None else margin * cost


def predicted(docs: DataFrame, text_col: str, model: LanguageModel) -> Column:
    """A struct column ``(language, probability, cost)`` of each whole text.

    Null texts and texts without a letter are ``und`` with probability and cost 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("language string, probability double, cost double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return shared.value.predict(texts)

    return predict(F.col(text_col))
