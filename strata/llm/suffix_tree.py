"""Score texts with a probabilistic suffix tree learnt from the whole corpus.

The tree predicts the class of the next token from the classes before it.  Each
frequent word is a class of its own; other words share one with those that end in
the same two bytes.  A context becomes a state only if the classes that follow it
differ enough from those that follow its shorter ending.  A token's probability is
that of its class in the longest state before it, times its share of the class.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize
from strata.llm.text import GramTable, words

END = b""  # the end token; no word is empty
BITS = 21  # of a class number, so that three fit in an integer
START = (1 << BITS) - 1


def tokens(text: str | None) -> list[bytes]:
    return [*words(text), END]


class TokenClasses:
    """Class numbers: one for each frequent word, else by the last two bytes."""

    def __init__(self, frequent: Iterable[bytes]):
        self.number = {w: (1 << 16) + i for i, w in enumerate(sorted({END, *frequent}))}

    def of(self, found: list[bytes]) -> list[int]:
        number = self.number
        return [number[w] if w in number else int.from_bytes(w[-2:], "big") for w in found]

    def runs(self, texts: list[list[int]], length: int) -> tuple[np.ndarray, np.ndarray]:
        """Packed runs of ``length`` classes ending at each token, and where each text begins."""
        pad = [START] * (length - 1)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        flat = np.fromiter((c for t in texts for part in (pad, t) for c in part), np.uint64,
                           int(sizes.sum()) + len(pad) * len(texts))
        out = flat.copy()
        for back in range(1, length):
            out[back:] |= flat[:-back] << np.uint64(BITS * back)
        return out[flat != START], np.cumsum(sizes) - sizes


class SuffixTree:
    """For each kept context the log10 ratio of a class's probability there to that without context."""

    def __init__(self, plain: pd.Series, levels: list[tuple[pd.DataFrame, pd.Series]], min_gain: float):
        """``plain``: probability by class.

        ``levels``: from short contexts to long ones, the counted runs (``gram``,
        ``n``), and how often each context occurs, rarer runs included.  A context is
        kept if its own distribution codes what follows with ``min_gain`` bits less.
        """
        self.levels = []
        shorter_of = lambda grams: plain.reindex(grams & START).to_numpy()
        for runs, occurs in levels:
            grams, n = runs["gram"].to_numpy(np.int64), runs["n"].to_numpy(float)
            contexts, at = np.unique(grams >> BITS, return_inverse=True)
            total = occurs.reindex(contexts).to_numpy(float)
            # what is not counted apart, and one more for each class seen, follows the shorter context
            spread = total - np.bincount(at, n, len(contexts)) + np.bincount(at, minlength=len(contexts))
            below = total + np.bincount(at, minlength=len(contexts))
            shorter = shorter_of(grams)
            own = (n + spread[at] * shorter) / below[at]
            rest = np.log2(np.maximum(spread, 1e-9) / below)
            gain = (np.bincount(at, n * np.log2(own / shorter), len(contexts))
                    + (total - np.bincount(at, n, len(contexts))) * rest)
            kept = gain >= min_gain
            ratio = np.log10(own / plain.reindex(grams & START).to_numpy())
            used = kept[at]
            self.levels.append((GramTable(grams[used].view(np.uint64)), ratio[used],
                                GramTable(contexts[kept].view(np.uint64)), rest[kept] * np.log10(2)))
            shorter_of = self._state(plain)

    def _state(self, plain: pd.Series):
        depth = len(self.levels)
        keep = np.uint64((1 << BITS * (depth + 1)) - 1)
        return lambda grams: (10 ** self.ratios(grams.view(np.uint64) & keep)
                              * plain.reindex(grams & START).to_numpy())

    def ratios(self, grams: np.ndarray) -> np.ndarray:
        """Log10 ratio for each run of as many classes as there are levels, and one."""
        out, todo = np.zeros(len(grams)), np.arange(len(grams))
        for depth in range(len(self.levels), 0, -1):
            table, ratio, contexts, rest = self.levels[depth - 1]
            grams = grams & np.uint64((1 << BITS * (depth + 1)) - 1)
            at = table.find(grams)
            hit = at >= 0
            out[todo[hit]] += ratio[at[hit]]
            todo, grams = todo[~hit], grams[~hit]
            at = contexts.find(grams >> np.uint64(BITS))
            out[todo[at >= 0]] += rest[at[at >= 0]]
        return out


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each token occurs: ``(word, n)``; the end token is the empty word."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                seen.update(tokens(text))
                if len(seen) > 400_000:
                    yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})
                    seen.clear()
        if seen:
            yield pd.DataFrame({"word": [w.decode() for w in seen], "n": list(seen.values())})

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def count_runs(docs: DataFrame, text_col: str, classes: TokenClasses, length: int,
               contexts: np.ndarray | None = None) -> DataFrame:
    """How often each run of ``length`` classes occurs, in all texts: ``(gram, n)``.

    With ``contexts`` only runs that begin with one of them count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (classes, None if contexts is None else GramTable(contexts.view(np.uint64))))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classes, wanted = shared.value
        parts: list[np.ndarray] = []

        def flush() -> pd.DataFrame:
            keys, n = np.unique(np.concatenate(parts), return_counts=True)
            parts.clear()
            return pd.DataFrame({"gram": keys.view(np.int64), "n": n})

        for batch in batches:
            for low in range(0, len(batch), 1000):
                grams, _ = classes.runs([classes.of(tokens(t)) for t in batch["text"][low:low + 1000]], length)
                if wanted is not None:
                    grams = grams[wanted.find(grams >> np.uint64(BITS)) >= 0]
                parts.append(grams)
                if sum(map(len, parts)) > 3_000_000:
                    yield flush()
        if parts:
            yield flush()

    return (docs.select(F.col(text_col).alias("text")).mapInPandas(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def train(docs: DataFrame, text_col: str, classes: TokenClasses, plain: pd.Series, n_tokens: int,
          depth: int = 2, max_runs: int = 1_000_000, max_contexts: int = 10_000, min_gain: float = 16.0) -> SuffixTree:
    """Learn a tree of ``depth`` 1 or 2 from all rows of ``docs``.

    Runs rarer than one in ``max_runs`` tokens are not counted apart, and a context
    grows longer only if it makes up one in ``max_contexts``.  So what reaches the
    driver is bounded by these numbers, however large the corpus is.
    """
    levels, contexts = [], None
    for length in range(2, depth + 2):
        runs = materialize(count_runs(docs, text_col, classes, length, contexts))
        occurs = runs.groupBy(F.shiftright("gram", BITS).alias("context")).agg(F.sum("n").alias("n"))
        often = runs.where(F.col("n") >= max(2, -(-n_tokens // max_runs))).toPandas()
        levels.append((often, occurs.toPandas().set_index("context")["n"]))
        contexts = often["gram"][often["n"] >= n_tokens / max_contexts].to_numpy(np.int64)
    return SuffixTree(plain, levels, min_gain)


def scored(docs: DataFrame, training: DataFrame, text_col: str, keep: list[str],
           frequent_share: float = 1e-4, common_share: float = 1e-5) -> DataFrame:
    """Log-probabilities (base 10) of every whole text, learnt from all texts of ``training``.

    Returns the columns ``keep`` of each row with ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``train_tokens``, ``base_score`` (single tokens, each
    count raised by one half, and one half for all unknown tokens) and ``score``
    (the suffix tree; unknown tokens cost as much as in ``base_score``).  A null
    text is an empty one, which still has its end token.

    Words that make up ``frequent_share`` of the training tokens are classes of
    their own; those that make up ``common_share`` are looked up in memory, and the
    others, without bound, are joined with their counts.
    """
    spark = docs.sparkSession
    counts = materialize(count_words(training, text_col))
    n_train, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    floor = n_train + 0.5 * (distinct + 1)
    is_common = F.col("n") >= max(1.0, common_share * n_train)
    common = {r["word"].encode(): r["n"] for r in counts.where(is_common).toLocalIterator()}
    classes = TokenClasses(w for w, n in common.items() if n >= frequent_share * n_train)

    @F.pandas_udf("long")
    def class_of(found: pd.Series) -> pd.Series:
        return pd.Series(classes.of([w.encode() for w in found]), dtype="int64")

    plain = (counts.groupBy(class_of("word").alias("class")).agg(F.sum(F.col("n") + 0.5).alias("mass"))
             .toPandas().set_index("class")["mass"])
    tree = train(training, text_col, classes, plain / plain.sum(), n_train)
    shared = spark.sparkContext.broadcast(
        (classes, tree, {w: float(np.log10((n + 0.5) / floor)) for w, n in common.items()}))

    @F.pandas_udf("n_tokens long, n_common long, common_score double, common_gain double, "
                  "others array<string>, gains array<float>")
    def read(texts: pd.Series) -> pd.DataFrame:
        classes, tree, known = shared.value
        out = []
        for low in range(0, len(texts), 1000):
            found = [tokens(t) for t in texts[low:low + 1000]]
            grams, starts = classes.runs([classes.of(t) for t in found], len(tree.levels) + 1)
            gains = tree.ratios(grams)
            for start, text in zip(starts, found):
                mine = gains[start:start + len(text)]
                logs = np.array([known.get(w, 1.0) for w in text])
                rare = np.flatnonzero(logs > 0)
                out.append((len(text), len(text) - len(rare), logs.sum() - len(rare), mine.sum() - mine[rare].sum(),
                            [text[i].decode() for i in rare], mine[rare].astype(np.float32)))
        return pd.DataFrame(out, columns=["n_tokens", "n_common", "common_score", "common_gain", "others", "gains"])

    rows = materialize(docs.select(F.struct(*keep).alias("kept"), read(text_col).alias("r"))
                       .select("kept", "r.*", F.monotonically_increasing_id().alias("row")))
    others = (rows.select("row", F.explode(F.arrays_zip("others", "gains")).alias("o"))
              .select("row", F.col("o.others").alias("word"), F.col("o.gains").alias("gain"))
              .join(counts.where(~is_common), "word", "left")
              .groupBy("row").agg(F.count("n").alias("n_rare"),
                                  F.sum(F.log10((F.coalesce("n", F.lit(0)) + 0.5) / floor)).alias("rare_score"),
                                  F.sum(F.when(F.col("n").isNotNull(), F.col("gain"))).alias("rare_gain")))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    base = F.col("common_score") + zero("rare_score")
    return (rows.drop("others", "gains").join(others, "row", "left")
            .select("kept.*", "n_tokens", (F.col("n_common") + zero("n_rare")).alias("n_known"),
                    F.lit(n_train).cast("long").alias("train_tokens"), base.alias("base_score"),
                    (base + F.col("common_gain") + zero("rare_gain")).alias("score")))
