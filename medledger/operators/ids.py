"""Deterministic ids for generated rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def deterministic_guid(*parts: Column | str) -> Column:
    """36-character upper-case GUID text derived from the business key.

    The md5 of the key's parts (joined with a separator that cannot occur in
    them unescaped) laid out 8-4-4-4-12: the same key gives the same id in every
    run and partitioning, and distinct keys give distinct ids in practice.
    """
    cols = [F.coalesce((F.col(p) if isinstance(p, str) else p).cast("string"), F.lit("\u0000")) for p in parts]
    h = F.upper(F.md5(F.concat_ws("\u0001", *cols)))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
