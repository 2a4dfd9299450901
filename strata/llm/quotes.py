"""Rebuild conversations from messages that quote what they answer.

Lines that begin with ``>`` are quoted; each further ``>`` is one level deeper.  A
message is taken apart into passages: all that stands at one level, its paragraphs and
its lines.  Quoted passages are normalised, hashed and joined with the own passages of
all messages, so a reply is placed even if it quotes a part of a message, or of several.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.components import materialize

MARKS = re.compile(r"^[ \t]*((?:>[ \t]?)+)")
INTRODUCTION = re.compile(r"^(On .{1,200} wrote|.{1,100} schrieb|.{1,100} a écrit|.{1,100} escribió) ?:$")


def levels(text: str | None) -> list[list[list[str]]]:
    """Blocks of adjacent lines at each quote level, marks removed.

    Level 0 is the author's own text, without lines that announce a quote.
    """
    found: list[list[list[str]]] = [[]]
    last = None
    for line in (text or "").splitlines():
        marks = MARKS.match(line)
        level = marks.group(1).count(">") if marks else 0
        if not level and INTRODUCTION.match(line.strip()):
            continue
        found.extend([] for _ in range(len(found), level + 1))
        if level != last:
            found[level].append([])
        found[level][-1].append(line[marks.end():] if marks else line)
        last = level
    return found


def normalised(lines: list[str]) -> str:
    return " ".join(" ".join(lines).lower().split())


def passages(blocks: list[list[str]], deeper: list[list[str]], min_words: int) -> dict[bytes, int]:
    """Hash and length of the passages at one level.

    Those are the whole text, the whole text with what it quotes in turn (``deeper``), and
    the paragraphs and lines of at least ``min_words`` words.
    """
    whole, quoted = (normalised([line for block in level for line in block]) for level in (blocks, deeper))
    if not whole:
        return {}
    parts = {whole, f"{whole}\n{quoted}"}
    for block in blocks:
        paragraph: list[str] = []
        for line in [*block, ""]:
            if line.strip():
                paragraph.append(line)
            elif paragraph:
                parts.update(p for p in map(normalised, ([line] for line in paragraph)) if p.count(" ") >= min_words - 1)
                joined = normalised(paragraph)
                if joined.count(" ") >= min_words - 1:
                    parts.add(joined)
                paragraph = []
    return {blake2b(p.encode("utf-8", "replace"), digest_size=16).digest(): len(p) for p in parts}


def traced(answers: DataFrame) -> DataFrame:
    """Follow answers ``(id, parent_id)``, one a message, up to the message that began the conversation.

    Returns ``(id, up, low, hops, ended)``: ``up`` lies ``hops`` answers above ``id`` and answers nothing
    if ``ended``.  Each round doubles the hops, so a conversation of n messages takes about log n rounds
    with at most one row a message.  Messages that lead into a ring never end; ``low`` is the smallest
    id from ``id`` up to ``up``.
    """
    answering = answers.select(F.col("id").alias("parent_id"), F.lit(False).alias("ended"))
    steps = materialize(answers.join(answering, "parent_id", "left")
                        .select("id", F.col("parent_id").alias("up"), F.col("id").alias("low"), F.lit(1).cast("long").alias("hops"),
                                F.coalesce("ended", F.lit(True)).alias("ended")))
    before, reach = None, 1
    while True:
        climbing = steps.where("not ended")
        left = climbing.count()
        # a number that stays the same is of messages that lead into rings, each shorter than that number
        if not left or (left == before and reach >= left):
            return steps
        before, reach = left, 2 * reach
        above = steps.select(F.col("id").alias("up"), *(F.col(c).alias(f"next_{c}") for c in ("up", "low", "hops", "ended")))
        steps = materialize(climbing.join(above, "up").select(
            "id", F.col("next_up").alias("up"), F.least("low", "next_low").alias("low"),
            (F.col("hops") + F.col("next_hops")).alias("hops"), F.col("next_ended").alias("ended")).unionByName(steps.where("ended")))


def answered(rows: DataFrame) -> DataFrame:
    """What each message answers: ``(id, parent_id)``.

    ``rows`` has the hashes of each message's ``own`` passages and the ``quoted`` ones with
    ``level`` and ``length``.  A passage stands for one message however many hold it, so the
    work grows with the passages and not with the pairs of messages that share one.
    """
    rows = rows.where("id is not null")
    known = (rows.select("id", F.explode("own").alias("key")).groupBy("key")
             .agg(F.count("*").alias("holders"), F.min("id").alias("first"), F.max("id").alias("last")))
    asked = (rows.select("id", F.explode(F.arrays_zip("quoted", "level", "length")).alias("q"))
             .select("id", F.col("q.quoted").alias("key"), "q.level", "q.length"))
    other = F.when(F.col("first") != F.col("id"), F.col("first")).when(F.col("last") != F.col("id"), F.col("last"))
    return (asked.join(known, "key").withColumn("parent_id", other).where("parent_id is not null")
            .groupBy("id").agg(F.min(F.struct("level", "holders", (-F.col("length")).alias("rest"), "parent_id")).alias("best"))
            .select("id", "best.parent_id"))


def threads(messages: DataFrame, id_col: str, text_col: str, min_words: int = 3) -> DataFrame:
    """Each message without its quotes, its place in the conversation and what it answers.

    Returns ``(thread_id, depth, <id_col>, parent_id, text)``; a conversation reads in
    the order of ``depth``, then id.  Quoted passages match regardless of case and
    white space; parts of a message match if they have ``min_words`` words.  Of several
    messages that are quoted, the one with the passage that the fewest messages hold is
    answered, then the one with the longest passage.  Of several messages that hold it,
    the one with the smallest id is answered.  If what a message answers is not there, it
    goes to the nearest message that is quoted within the quote.  ``thread_id`` is the id
    of the message that begins the conversation, ``depth`` the number of answers between
    it and the message.  Messages without a quote, without text, or whose quote is found
    nowhere begin a conversation.  Of messages that answer each other in a ring, the one
    with the smallest id begins.  Ids are integers; a message without one answers nothing
    and is answered by none.
    """

    @F.pandas_udf("text string, own array<binary>, quoted array<binary>, level array<int>, length array<int>")
    def split(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found = [*levels(text), []]
            hashed = [passages(blocks, deeper, min_words) for blocks, deeper in zip(found, found[1:])]
            quoted = [(key, level, length) for level, keys in enumerate(hashed[1:], 1) for key, length in keys.items()]
            out.append(("\n".join(line for block in found[0] for line in block).strip(), list(hashed[0]),
                        *([q[i] for q in quoted] for i in range(3))))
        return pd.DataFrame(out, columns=["text", "own", "quoted", "level", "length"])

    rows = materialize(messages.select(F.col(id_col).alias("id"), split(text_col).alias("m")).select("id", "m.*"))
    parents = materialize(answered(rows))
    steps = traced(parents)
    rings = steps.where("not ended").select("up").distinct().join(steps.select(F.col("id").alias("up"), "low"), "up")
    firsts = rings.select(F.col("low").alias("id")).distinct()
    if not firsts.isEmpty():
        parents = materialize(parents.join(firsts, "id", "left_anti"))
        steps = traced(parents)
    placed = parents.join(steps.select("id", F.col("up").alias("thread_id"), F.col("hops").alias("depth")), "id")
    return (rows.select("id", "text").join(placed, "id", "left")
            .select(F.coalesce("thread_id", "id").alias("thread_id"), F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.col("id").alias(id_col), "parent_id", "text"))
