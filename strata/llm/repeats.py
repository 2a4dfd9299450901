"""Remove passages that occur earlier in the same text or in another one.

Every byte covered by a string of ``length`` bytes that also starts earlier goes; earlier
means in a document with a smaller id, or further ahead in the same one.

Repeats are the intervals of common prefixes in a suffix array: a scan with a stack finds
each group of suffixes that share more than their neighbours do, and the group is a maximal
repeat if the bytes before its suffixes differ.  One suffix array of a whole corpus would
not fit anywhere, so the texts are cut first, by their content alone:

1. each string of ``length`` bytes belongs to its first least *gram*, by hash, and the strings
   of one such gram form a *fragment*; so equal strings always meet under equal grams,
   whatever surrounds them;
2. a fragment that occurs earlier as a whole is covered.  Tasks drop what repeats among
   their own texts before anything is sent on, so copies do not pile up under a gram;
3. only where different fragments share a gram, which is at the edges of repeats, their
   bytes are gathered, and a suffix array of these finds the maximal repeats.  If very many
   share a gram, their strings are sent on one by one, so that no gram is too large.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh64_intdigest

from strata.llm.components import materialize

MIX = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xCA5A826395121157, 0xA0761D6478BD642F], np.uint64)
PIECE = 1 << 19  # bytes hashed at once
SIZE_BITS = 20  # a fragment's place is its start and, in these lowest bits, its number of strings
CROWD = 4096  # different fragments under one gram that a suffix array takes


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * MIX[1]
    return h ^ (h >> np.uint64(29))


def fragments(data: np.ndarray, valid: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``(gram, content, start, size)`` of the fragments of ``data``.

    ``valid`` marks where a string of ``length`` bytes may start.  ``content`` is a hash of all
    bytes that the fragment's strings cover.
    """
    n = len(data) - length + 1
    h = mixed((data.astype(np.uint64) + np.uint64(1)) * MIX[0])
    span = 1
    while span * 4 <= length:  # hashes of runs of 2, 4, 8 ... bytes
        h = h[:-span] * MIX[span % 3 + 1] + mixed(h[span:])
        span *= 2
    gram = mixed(h)
    least, reach, wide = gram, 1, length - span + 1
    while reach * 2 <= wide:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[wide - reach:][:n])
    whole = np.zeros(n, np.uint64)
    for back in [*range(0, length - span, span), length - span]:
        whole = mixed(whole * MIX[2] + h[back:back + n])
    at = np.flatnonzero(valid[:n])
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (at, at)
    last = (least[1:] != least[:-1]) | (gram[:n - 1] == least[:-1])  # the next string has another gram, or the same further on
    opens = np.flatnonzero(np.concatenate([[True], last[at[1:] - 1] | (np.diff(at) != 1)]))
    size = np.diff(np.append(opens, len(at)))
    start = at[opens]
    content = mixed(whole[start] * MIX[3] + whole[start + size - 1]) + size.astype(np.uint64)
    return least[start], content, start, size


def pieces(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined up to a bounded size: bytes, valid starts, and for each part its text and place there."""
    parts, size = [], 0
    for row, text in enumerate(texts):
        for low in range(0, max(1, len(text) - length + 1), PIECE):
            part = text[low:low + PIECE + length - 1]
            if len(part) < length:
                continue
            if size and size + len(part) > PIECE:
                yield _joined(parts, length)
                parts, size = [], 0
            parts.append((row, low, part))
            size += len(part)
    if parts:
        yield _joined(parts, length)


def _joined(parts: list[tuple], length: int) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(p for _, _, p in parts), np.uint8)
    ends = np.cumsum([len(p) for _, _, p in parts])
    valid = np.ones(len(data), bool)
    for end in ends:
        valid[end - length + 1:end] = False
    begins = np.concatenate([[0], ends[:-1]])
    return data, valid, np.array([r for r, _, _ in parts]), np.stack([begins, [low for _, low, _ in parts]])


def repeated_here(content: np.ndarray, order: list[np.ndarray]) -> np.ndarray:
    """Whether the same content occurs earlier, by the columns of ``order``."""
    by = np.lexsort([*order[::-1], content])
    opens = np.concatenate([[True], content[by][1:] != content[by][:-1]])
    first = by[np.maximum.accumulate(np.where(opens, np.arange(len(by)), 0))]
    out = np.zeros(len(by), bool)
    out[by] = np.any([c[by] != c[first] for c in order], axis=0)
    return out


def all_fragments(texts: DataFrame, length: int) -> DataFrame:
    """``(gram, content, doc, part, place, known)``; ``known`` ones repeat within the texts of their task."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = pc.rank(batch["doc"], null_placement="at_start", tiebreaker="dense").to_numpy()
            part = batch["part"].to_numpy()
            for data, valid, rows, (begins, lows) in pieces([t or b"" for t in batch["text"].to_pylist()], length):
                gram, content, start, size = fragments(data, valid, length)
                owner = np.searchsorted(begins, start, "right") - 1
                row = rows[owner]
                place = (start - begins[owner] + lows[owner] << SIZE_BITS) + size
                known = repeated_here(content, [rank[row], part[row], place])
                gram = np.where(known, mixed(place.astype(np.uint64) * MIX[0] + rank[row].astype(np.uint64)), gram)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(content.view(np.int64)), batch["doc"].take(pa.array(row)),
                     pa.array(part[row]), pa.array(place), pa.array(known)], ["gram", "content", "doc", "part", "place", "known"])

    kind = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(cut, f"gram long, content long, doc {kind}, part int, place long, known boolean")


def marked(found: DataFrame) -> DataFrame:
    """Fragments that are covered (null ``gram``) or may be in part, with how many others share their gram."""
    alike = Window.partitionBy("gram", "content").orderBy("doc", "part", "place")
    own = F.struct("doc", "part", "place")
    found = found.withColumns({"later": F.col("known") | (F.first(own).over(alike) != own), "turn": F.row_number().over(alike)})
    found = found.withColumn("others", F.sum((~F.col("known") & (F.col("turn") == 1)).cast("int")).over(Window.partitionBy("gram")))
    return (found.where(F.col("later") | (F.col("others") > 1))
            .select("doc", "part", "place", F.when(~F.col("later"), F.col("gram")).alias("gram"), "others"))


def maximal_repeats(texts: list[bytes], sizes: list[int], length: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(bytes, suffixes)`` of each maximal repeat among the first ``sizes[i]`` suffixes of each text.

    All occurrences are listed, by number: the suffixes of the first text, then those of the second, and so on.
    """
    width = max(map(len, texts))
    data = np.frombuffer(b"".join(t + bytes(width) for t in texts) + bytes(width), np.uint8)
    begins = np.cumsum([0] + [len(t) + width for t in texts[:-1]])
    text = np.repeat(np.arange(len(texts)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    at = begins[text] + offset
    left = np.array([len(t) for t in texts])[text] - offset
    suffixes = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    order = np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")
    ranked = suffixes[order]
    differ = ranked[1:] != ranked[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    common = np.minimum(common, np.minimum(left[order][1:], left[order][:-1]))
    before = np.where(offset > 0, data[at - 1].astype(np.int16), np.int16(256))[order]  # what stands before a text is not known
    changes = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | (before[1:] == 256))])
    common = np.append(np.where(common >= length, common, 0), 0)
    stack: list[tuple[int, int]] = []
    busy = np.flatnonzero(common)
    for i in np.union1d(busy, busy + 1).tolist():
        shared, low = int(common[i]), i
        while stack and stack[-1][0] > shared:
            size, low = stack.pop()
            if changes[i] > changes[low]:  # the bytes before differ: it cannot be longer
                yield size, order[low:i + 1]
        if shared and (not stack or stack[-1][0] < shared):
            stack.append((shared, low))


def covered_parts(rows: list[tuple], length: int) -> Iterator[tuple]:
    """``(doc, part, start, end)`` of what occurs earlier; rows are ``(key, doc, part, place, text)`` in order."""
    sizes = [row[3] & (1 << SIZE_BITS) - 1 for row in rows]
    reach = np.zeros(sum(sizes), np.int64)
    for size, suffixes in maximal_repeats([row[4] for row in rows], sizes, length):
        later = suffixes[suffixes != suffixes.min()]
        reach[later] = np.maximum(reach[later], size)
    ends = np.cumsum(sizes)
    for i in np.flatnonzero(reach).tolist():
        row = int(np.searchsorted(ends, i, "right"))
        start = (rows[row][3] >> SIZE_BITS) + i - int(ends[row]) + sizes[row]
        yield *rows[row][1:3], start, start + int(reach[i])


def edge_repeats(edges: DataFrame, length: int) -> DataFrame:
    """Covered parts of fragments ``(gram, doc, part, place, text)`` that share a gram with others."""
    doc = edges.schema["doc"].dataType
    types = [to_arrow_type(doc), pa.int32(), pa.int64(), pa.int64()]

    def covered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("gram", "doc", "part", "place", "text"))):
                if held and row[0] == held[-1][0]:
                    if row[1:4] == held[-1][1:4]:
                        continue  # a row that the table holds twice
                    if len(row[4]) == length and row[4] == held[-1][4]:  # one string of a crowded gram: the first is enough
                        yield *row[1:3], row[3] >> SIZE_BITS, (row[3] >> SIZE_BITS) + length
                        continue
                elif len(held) >= CROWD:
                    yield from covered_parts(held, length)
                    held = []
                held.append(row)
        if held:
            yield from covered_parts(held, length)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = []
        for row in covered(batches):
            out.append(row)
            if len(out) == 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc", "part", "start", "end"])
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], ["doc", "part", "start", "end"])

    return (edges.repartition("gram").sortWithinPartitions("gram", "doc", "part", "place")
            .mapInArrow(run, f"doc {doc.simpleString()}, part int, start long, end long"))


def edge_texts(texts: DataFrame, length: int) -> DataFrame:
    """The bytes of the fragments listed in ``marks``; of crowded grams, each string on its own."""
    doc = texts.schema["doc"].dataType
    types = [pa.int64(), to_arrow_type(doc), pa.int32(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for doc, part, text, marks in zip(*(batch[c].to_pylist() for c in ("doc", "part", "text", "marks"))):
                for mark in marks or ():
                    start, size = mark["place"] >> SIZE_BITS, mark["place"] & (1 << SIZE_BITS) - 1
                    if mark["others"] <= CROWD:
                        out.append((mark["gram"], doc, part, mark["place"], text[start:start + size + length - 1]))
                        continue
                    for at in range(start, start + size):
                        string = text[at:at + length]
                        out.append((xxh64_intdigest(string) - (1 << 63), doc, part, (at << SIZE_BITS) + 1, string))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)],
                                                 ["gram", "doc", "part", "place", "text"])

    return texts.mapInArrow(cut, f"gram long, doc {doc.simpleString()}, part int, place long, text binary")


def without_repeats(docs: DataFrame, id_col: str, text_col: str, length: int = 100) -> DataFrame:
    """``(<id_col>, n_bytes, kept, removed)`` for each row of ``docs``.

    ``kept`` holds the UTF-8 bytes that are left and ``removed`` the ``(start, end)`` of each
    run that went, both by the text as it was.  A null text is an empty one.  A null id comes
    before all others; rows with the same id are ordered by a hash of their texts, and rows
    equal in both are one document, listed twice with the same result.  ``length`` is 4 or more.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text")) \
        .select("doc", (F.crc32("text") % (1 << 15)).cast("int").alias("part"), "text")
    marks = materialize(marked(all_fragments(texts, length)))
    size = F.col("place").bitwiseAND((1 << SIZE_BITS) - 1)
    start = F.shiftright("place", SIZE_BITS)
    edges = (marks.where("gram is not null").groupBy("doc", "part")
             .agg(F.collect_set(F.struct("place", "gram", "others")).alias("marks")))
    spans = (marks.where("gram is null").select("doc", "part", start.alias("start"), (start + size + length - 1).alias("end"))
             .unionByName(edge_repeats(edge_texts(_joined_by_row(texts, edges).where("marks is not null"), length), length))
             .groupBy("doc", "part").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    kind = docs.schema[id_col].dataType
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                runs: list[dict] = []
                for s in sorted(spans or (), key=lambda s: s["start"]):
                    if runs and s["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], s["end"])
                    else:
                        runs.append(s)
                edges = [0, *(x for r in runs for x in (r["start"], r["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(runs)
            yield pa.RecordBatch.from_arrays([batch["doc"], pc.binary_length(batch["text"]).cast(pa.int64()), pa.array(kept, pa.binary()),
                                              pa.array(removed, span)], ["doc", "n_bytes", "kept", "removed"])

    return (_joined_by_row(texts, spans)
            .mapInArrow(cut, f"doc {kind.simpleString()}, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
            .withColumnRenamed("doc", id_col))


def _joined_by_row(texts: DataFrame, lists: DataFrame) -> DataFrame:
    """Every text with its list; both uses join on the same keys, so the texts are shuffled once."""
    other = lists.withColumnsRenamed({"doc": "_doc", "part": "_part"})
    return texts.join(other, F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("part") == F.col("_part")), "left").drop("_doc", "_part")
