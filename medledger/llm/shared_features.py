"""Which hashed features do several documents have in common?

The order of all hashes is cut into fragments, and every document sends each fragment its part, packed in
binary columns.  A fragment sees all holders of its hashes and reports those with more than one.
A function gives each text its 16-byte key and its sorted distinct hashes.  Documents with equal keys count
as one holder, so copies do not make a feature common.

A fragment fixes the first bits of its hashes, and only the next 32 are sent and compared: ``shortened`` tells which
hashes become one.  In a full fragment that makes about one feature in 4000 look common that is not.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from medledger.llm.corpus import map_texts

PER_FRAGMENT = 1_000_000  # hashes that one task compares, at most
PARTS = "deal long, keys binary, totals binary, sizes binary, grams binary, held binary"


def content_key(content: bytes) -> bytes:
    """Equal for equal contents."""
    return xxhash.xxh3_128_digest(content)


def fragment_bits(total: int) -> int:
    """How many first bits of a hash name its fragment, so that ``total`` hashes fill none beyond its limit."""
    return max(1, (total // PER_FRAGMENT).bit_length())


def shortened(hashes: np.ndarray, bits: int) -> np.ndarray:
    """The hashes without what follows the fragment's ``bits`` and the next 32."""
    return hashes >> np.uint64(32 - bits) << np.uint64(32 - bits)


def fragment_rows(docs: DataFrame, features: Callable[[str], tuple[bytes, np.ndarray]], bits: int, id_col: str,
                  text_col: str) -> DataFrame:
    """Per slice of documents and fragment: keys of the sets, sizes of their parts, and the parts' hashes."""
    def make():
        def apply(_, texts):
            sets = {key: grams for key, grams in map(features, texts) if len(grams)}
            if not sets:
                return {name: [] for name in ("fragment", "keys", "totals", "sizes", "grams")}
            grams = np.concatenate(list(sets.values()))
            totals = np.fromiter(map(len, sets.values()), np.int64, len(sets))
            owner = np.repeat(np.arange(len(sets)), totals)
            fragment = (grams >> np.uint64(64 - bits)).astype(np.int64)
            grams = (grams >> np.uint64(32 - bits)).astype("<u4")
            order = np.argsort(fragment, kind="stable")
            bounds = np.searchsorted(fragment[order], np.arange((1 << bits) + 1))
            keys = np.frombuffer(b"".join(sets), "V16")
            out = {name: [] for name in ("fragment", "keys", "totals", "sizes", "grams")}
            for f in np.flatnonzero(np.diff(bounds)):
                own = order[bounds[f]:bounds[f + 1]]
                holders, sizes = np.unique(owner[own], return_counts=True)
                for name, value in (("fragment", int(f)), ("keys", keys[holders].tobytes()),
                                    ("totals", totals[holders].astype("<i4").tobytes()),
                                    ("sizes", sizes.astype("<i4").tobytes()), ("grams", grams[own].tobytes())):
                    out[name].append(value)
            return out
        return apply

    return map_texts(docs, "fragment long, keys binary, totals binary, sizes binary, grams binary", make,
                     id_col, text_col, rows=2500)


def shared_parts(table: pa.Table, fragment: int, bits: int) -> pa.Table:
    """Of one fragment: per holder of n-grams that other sets have too, these n-grams and their frequencies.

    The rows are dealt by holder, so that the next step finds all parts of a set in one place.
    """
    joined = {name: b"".join(table.column(name).to_pylist()) for name in ("keys", "totals", "sizes", "grams")}
    keys, totals = np.frombuffer(joined["keys"], "V16"), np.frombuffer(joined["totals"], "<i4")
    sizes, grams = np.frombuffer(joined["sizes"], "<i4"), np.frombuffer(joined["grams"], "<u4")
    # Equal sets met in different slices count once.
    halves = keys.view(np.uint64).reshape(-1, 2)
    order = np.lexsort(halves.T)
    fresh = np.append(True, (halves[order][1:] != halves[order][:-1]).any(axis=1))
    single = np.zeros(len(keys), bool)
    single[order[fresh]] = True
    owner = np.repeat(np.arange(len(keys)), sizes)
    kept = single[owner]
    owner, grams = owner[kept], grams[kept]
    order = np.argsort(grams, kind="stable")
    starts = np.flatnonzero(np.append(True, grams[order][1:] != grams[order][:-1]))
    times = np.diff(np.append(starts, len(grams)))
    held = np.empty(len(grams), np.int64)
    held[order] = np.repeat(times, times)
    shared = held > 1
    owner, held = owner[shared], held[shared]
    grams = (np.uint64(fragment) << np.uint64(64 - bits)) | (grams[shared].astype(np.uint64) << np.uint64(32 - bits))
    deal = (halves[:, 0] % np.uint64(1 << bits)).astype(np.int64)[owner]
    order = np.lexsort((owner, deal))
    owner, grams, held, deal = owner[order], grams[order], held[order], deal[order]
    bounds = np.flatnonzero(np.append(True, deal[1:] != deal[:-1])) if len(deal) else np.empty(0, int)
    out = {name: [] for name in ("deal", "keys", "totals", "sizes", "grams", "held")}
    for a, b in zip(bounds, np.append(bounds[1:], len(deal))):
        holders, counts = np.unique(owner[a:b], return_counts=True)
        for name, value in (("deal", int(deal[a])), ("keys", keys[holders].tobytes()),
                            ("totals", totals[holders].tobytes()), ("sizes", counts.astype("<i4").tobytes()),
                            ("grams", grams[a:b].tobytes()), ("held", held[a:b].astype("<i4").tobytes())):
            out[name].append(value)
    return pa.table(out, schema=pa.schema([("deal", pa.int64()), *((c, pa.binary()) for c in list(out)[1:])]))


def shared_sets(table: pa.Table) -> Iterator[tuple[bytes, int, np.ndarray, np.ndarray]]:
    """Per set of one deal: its key, its size, and its shared hashes, rarest first, with their frequencies."""
    joined = {c: b"".join(table.column(c).to_pylist()) for c in ("keys", "totals", "sizes", "grams", "held")}
    keys, totals = np.frombuffer(joined["keys"], "V16"), np.frombuffer(joined["totals"], "<i4")
    sizes, grams = np.frombuffer(joined["sizes"], "<i4"), np.frombuffer(joined["grams"], np.uint64)
    held = np.frombuffer(joined["held"], "<i4")
    _, first, number = np.unique(keys.view(np.uint64).reshape(-1, 2), axis=0, return_index=True, return_inverse=True)
    owner = np.repeat(number.ravel(), sizes)
    order = np.lexsort((grams, held, owner))
    bounds = np.searchsorted(owner[order], np.arange(len(first) + 1))
    for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
        own = order[a:b]
        yield keys[first[k]].tobytes(), int(totals[first[k]]), grams[own], held[own]


def shared_features(docs: DataFrame, features: Callable[[str], tuple[bytes, np.ndarray]], total: int, id_col: str,
                    text_col: str) -> DataFrame:
    """Packed parts (columns of ``PARTS``) of all sets with shared features; ``total`` is the number of features."""
    bits = fragment_bits(total)
    return fragment_rows(docs, features, bits, id_col, text_col).groupBy("fragment").applyInArrow(
        lambda key, table: shared_parts(table, key[0].as_py(), bits), PARTS)
