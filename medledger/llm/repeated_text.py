"""Removal of byte strings that repeat text of an earlier document, through hashed anchors.

Every window of ``LENGTH`` bytes is anchored at the place inside it whose short string has the smallest hash;
equal windows have equal anchors.  Windows whose anchor occurs in one document only cannot repeat and are
left out.  The others travel with the few bytes around their anchor to a task that holds all their equals.
There a difference cover modulo three names each triple of eight-byte characters at two of three places once.
Two names cover all but two bytes of a window, so equal windows are those with equal names and equal bytes
beside them; a window at one of the remaining places is compared through its next named place.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm.corpus import map_texts, read_table, saved
from medledger.llm.shared_features import content_key, fragment_bits, shared_features, shared_sets, shortened

LENGTH = 50  # bytes that make a repeat; the names of ``equal_windows`` are built for this length
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1  # places of an anchor within a window
CONTEXTS_PER_TASK = 30_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
HIGH = np.uint64(0xFFFFFFFF00000000)


def words_at(data: bytes, order: str = "<") -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((max(len(data) - 7, 0),), f"{order}u8", data, strides=(1,))


def anchors(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, last window) per run of windows with the same anchor."""
    if len(data) < LENGTH:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    words, n = words_at(data), len(data) - ANCHOR + 1
    hashes = words[:n] * MIX[0] + words[8:n + 8] * MIX[1] + words[12:n + 12] * MIX[2]
    hashes ^= hashes >> np.uint64(31)
    hashes *= MIX[1]
    hashes ^= hashes >> np.uint64(33)
    least = (hashes & HIGH) | np.arange(n, dtype=np.uint64)
    width = 1
    while 2 * width <= PLACES:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < PLACES:
        least = np.minimum(least[:width - PLACES], least[PLACES - width:])
    place = (least & ~HIGH).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    # The smallest hashes crowd at the low end; mixed once more, they spread evenly over tasks.
    spread = hashes[place[first]] * MIX[0]
    spread ^= spread >> np.uint64(32)
    return spread * MIX[2], first, np.append(first[1:], len(place)) - 1


def anchor_set(text: str) -> tuple[bytes, np.ndarray]:
    data = text.encode()
    return content_key(data), np.unique(anchors(data)[0])


def ranks(*keys: np.ndarray) -> np.ndarray:
    """Dense rank of each row of ``keys``, first key most significant: equal rows get equal names."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys:
        own = key[order]
        new[1:] |= own[1:] != own[:-1]
    out = np.empty(len(order), np.int64)
    out[order] = np.cumsum(new)
    return out


def least_holder(holder: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """The smallest holder among the rows with the same keys: neighbours once the rows are sorted."""
    if not len(holder):
        return holder
    name = ranks(*keys)
    order = np.lexsort((holder, name))
    first = np.flatnonzero(np.append(True, name[order][1:] != name[order][:-1]))
    return holder[order][first][name]


def earliest_holders(data: bytes, starts: np.ndarray, holder: np.ndarray) -> np.ndarray:
    """For each window start, the smallest holder of an equal window of ``LENGTH`` bytes in ``data``."""
    data += bytes(LENGTH)
    letters, words = np.frombuffer(data, np.uint8), words_at(data, ">")
    rest = starts % 3
    # Places at which names are needed: sampled ones (not divisible by three) that begin or continue a window.
    sampled = np.concatenate([starts[rest == 1], starts[rest == 2], starts[rest == 0] + 1, starts[rest == 0] + 2,
                              starts[rest == 1] + 1, starts[rest == 2] + 2])
    needed = np.zeros(len(data), bool)
    needed[sampled] = needed[sampled + 24] = True
    places = np.flatnonzero(needed)
    name = np.zeros(len(data), np.int32)  # of the triple of eight-byte characters from each sampled place on
    name[places] = ranks(*(words[places + k].astype(np.uint64) for k in (0, 8, 16)))
    found = holder.copy()

    def merge(chosen: np.ndarray, skip: int) -> None:
        """Compare windows by their first ``skip`` letters, two names, and the letters behind these."""
        own = starts[chosen]
        after = own + skip
        keys = [*(letters[own + k] for k in range(skip)), name[after], name[after + 24],
                *(letters[own + k] for k in range(skip + 48, LENGTH))]
        found[chosen] = np.minimum(found[chosen], least_holder(holder[chosen], *keys))

    merge(np.flatnonzero(rest != 0), 0)  # sampled with sampled
    merge(np.flatnonzero(rest != 2), 1)  # the others with places before a sampled one
    merge(np.flatnonzero(rest != 1), 2)  # and with places two before one
    return found


def contexts(docs: DataFrame, tasks: int, bits: int) -> DataFrame:
    """Per slice of documents (with ``shared`` anchors, shortened) and task: distinct strings around anchors, and who has them."""
    def make():
        def apply(rows, texts):
            held: dict[int, dict[bytes, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
            for row, text in zip(rows, texts):
                data = text.encode()
                hashes, first, last = anchors(data)
                known = np.isin(shortened(hashes, bits), np.frombuffer(row["shared"], np.uint64))
                task = (hashes[known] >> np.uint64(32)) * np.uint64(tasks) >> np.uint64(32)
                for t, a, b in zip(task.tolist(), first[known].tolist(), last[known].tolist()):
                    held[t][data[a:b + LENGTH]].append((row["doc_id"], a))
            out = {name: [] for name in ("task", "strings", "lengths", "holders", "places")}
            for task, strings in held.items():
                places = np.array([place for own in strings.values() for place in own], np.int64)
                for name, value in (
                        ("task", task), ("strings", b"".join(strings)),
                        ("lengths", np.fromiter(map(len, strings), "<i4", len(strings)).tobytes()),
                        ("holders", np.fromiter(map(len, strings.values()), "<i4", len(strings)).tobytes()),
                        ("places", places.tobytes())):
                    out[name].append(value)
            return out
        return apply

    return map_texts(docs, "task long, strings binary, lengths binary, holders binary, places binary", make,
                     "row", "text", rows=1000)


def repeats(table: pa.Table, deals: int) -> pa.Table:
    """Of one task: the windows that an earlier document has too, as (document, first window, bits), dealt by document."""
    least: dict[bytes, int] = {}
    members: list[tuple[np.ndarray, list[bytes], np.ndarray]] = []
    for row in table.to_pylist():
        places = np.frombuffer(row["places"], np.int64).reshape(-1, 2)
        counts = np.frombuffer(row["holders"], "<i4")
        ends = np.cumsum(np.frombuffer(row["lengths"], "<i4")).tolist()
        strings = [row["strings"][a:b] for a, b in zip([0, *ends], ends)]
        for string, doc in zip(strings, np.minimum.reduceat(places[:, 0], np.cumsum(counts) - counts).tolist()):
            least[string] = min(doc, least.get(string, doc))
        members.append((places, strings, counts))
    number = {string: k for k, string in enumerate(least)}
    lengths = np.fromiter(map(len, least), np.int64, len(least))
    begin, windows = np.cumsum(lengths) - lengths, lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(least)), windows)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    holder = np.fromiter(least.values(), np.int64, len(least))[owner]
    earliest = np.zeros((len(least), PLACES), np.int64)
    earliest[:] = np.iinfo(np.int64).max
    earliest[owner, step] = earliest_holders(b"".join(least), begin[owner] + step, holder)
    doc, start, bits = [], [], []
    for places, strings, counts in members:
        own = np.repeat(np.fromiter(map(number.__getitem__, strings), np.int64, len(strings)), counts)
        doc.append(places[:, 0])
        start.append(places[:, 1])
        bits.append((earliest[own] < places[:, :1]) @ (1 << np.arange(PLACES, dtype=np.int64)))
    doc, start, bits = map(np.concatenate, (doc, start, bits))
    some = bits > 0
    marks = np.stack([doc[some], start[some], bits[some]], axis=1)
    deal = marks[:, 0] % deals
    marks = marks[np.argsort(deal, kind="stable")]
    bounds = np.searchsorted(marks[:, 0] % deals, np.arange(deals + 1))
    used = np.flatnonzero(np.diff(bounds))
    return pa.table({"deal": pa.array(used, pa.int64()),
                     "marks": pa.array([marks[bounds[d]:bounds[d + 1]].tobytes() for d in used], pa.binary())})


def marks_by_document(table: pa.Table) -> pa.Table:
    marks = np.concatenate([np.frombuffer(m, np.int64).reshape(-1, 3) for m in table.column("marks").to_pylist()])
    marks = marks[np.argsort(marks[:, 0], kind="stable")]
    docs, first = np.unique(marks[:, 0], return_index=True)
    return pa.table({"doc_id": pa.array(docs, pa.int64()), "marks": pa.array(
        [part[:, 1:].tobytes() for part in np.split(marks, first[1:])], pa.binary())})


def kept_bytes(data: bytes, marks: bytes | None, copy: bool) -> tuple[bytes, int]:
    """``data`` without its repeated windows, and the number of runs removed."""
    if copy and len(data) >= LENGTH:
        return b"", 1
    if not marks:
        return data, 0
    start, bits = np.frombuffer(marks, np.int64).reshape(-1, 2).T
    row, step = np.nonzero(bits[:, None] >> np.arange(PLACES) & 1)
    begin = start[row] + step
    change = np.bincount(begin, minlength=len(data) + 1) - np.bincount(begin + LENGTH, minlength=len(data) + 1)
    gone = np.cumsum(change)[:-1] > 0
    runs = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(data, np.uint8)[~gone].tobytes(), runs


def without_repeats(docs: DataFrame, digests: bool = False, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the kept text (``digests``: its kept_sha256).

    A byte goes when a string of ``LENGTH`` bytes around it also starts in a document with a smaller id.
    Texts are compared as UTF-8 on the input; a character cut by a removal is dropped from the kept text,
    not from its digest.  Null, empty and shorter texts stay as they are.  Rows that repeat an id and its text are
    treated alike.  A document without an id, or whose id names several texts, stays whole, and no text goes on
    its account.  Further columns of ``docs`` are ignored.
    """
    def sign():
        def apply(ids, texts):
            found = [anchor_set(text) for text in texts]
            return {"doc_id": ids, "n": [len(hashes) for _, hashes in found], "set_key": [key for key, _ in found]}
        return apply

    signed = saved(map_texts(docs, "doc_id long, n long, set_key binary", sign, id_col, text_col))
    named = signed.groupBy("doc_id").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("last")).where(
        "doc_id IS NOT NULL AND set_key = last").drop("last")
    # Of equal texts the first one is compared; the others repeat it wholly.
    originals = named.groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    total = signed.agg(F.sum("n")).first()[0] or 0
    parts = shared_features(docs, anchor_set, total, id_col, text_col)

    def shared(table):
        rows = [(key, features.tobytes()) for key, _, features, _ in shared_sets(table)]
        return pa.table({"set_key": pa.array([r[0] for r in rows], pa.binary()),
                         "shared": pa.array([r[1] for r in rows], pa.binary())})

    known = parts.groupBy("deal").applyInArrow(lambda key, table: shared(table), "set_key binary, shared binary")
    known = saved(originals.join(known, "set_key").select("doc_id", "shared"))
    tasks = (known.agg(F.sum(F.length("shared") / 8)).first()[0] or 0) // CONTEXTS_PER_TASK + 1
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    around = contexts(texts.join(known, "doc_id").select(F.struct("doc_id", "shared").alias("row"), "text"),
                      int(tasks), fragment_bits(total))
    marks = (around.groupBy("task").applyInArrow(lambda key, table: repeats(table, int(tasks)), "deal long, marks binary")
             .groupBy("deal").applyInArrow(lambda key, table: marks_by_document(table), "doc_id long, marks binary"))
    marks = saved(marks)  # small; the shuffled texts and strings behind it go before the texts are shuffled again
    copies = named.join(originals.select("doc_id"), "doc_id", "left_anti").select("doc_id", F.lit(True).alias("copy"))
    removals = marks.withColumn("copy", F.lit(False)).unionByName(copies, allowMissingColumns=True)

    def cut():
        def apply(rows, texts):
            data = [text.encode() for text in texts]
            kept = [kept_bytes(d, r["marks"], bool(r["copy"])) for d, r in zip(data, rows)]
            out = {"doc_id": [r["doc_id"] for r in rows], "n_bytes": [len(d) for d in data],
                   "n_removed": [len(d) - len(k) for d, (k, _) in zip(data, kept)], "n_spans": [s for _, s in kept]}
            if digests:
                return out | {"kept_sha256": [hashlib.sha256(k).hexdigest() for k, _ in kept]}
            return out | {"text": [k.decode("utf-8", "ignore") for k, _ in kept]}
        return apply

    rows = texts.join(removals, "doc_id", "left").select(F.struct("doc_id", "marks", "copy").alias("row"), "text")
    last = "kept_sha256 string" if digests else "text string"
    return map_texts(rows, f"doc_id long, n_bytes long, n_removed long, n_spans long, {last}", cut, "row", "text")


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    return without_repeats(read_table(spark, folder, "documents"), digests=True)
