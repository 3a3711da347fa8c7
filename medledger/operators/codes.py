"""Code matching with SQL ``LIKE`` patterns that may hold character classes.

Spark's ``like`` knows ``%`` and ``_`` but not ``[...]`` classes, which the
source's code lists use (``99[23][01]_%``).  Patterns are translated once to
an anchored regular expression, so matching stays a JVM-side ``rlike``.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def like_to_regex(pattern: str) -> str:
    """``%`` any run, ``_`` one character, ``[abc]``/``[a-c]``/``[^a]`` a class; the rest literal."""
    out, i = ["^"], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "%":
            out.append(".*")
        elif ch == "_":
            out.append(".")
        elif ch == "[" and "]" in pattern[i + 1:]:
            end = pattern.index("]", i + 1)
            body = pattern[i + 1:end]
            neg = body.startswith("^")
            body = body[1:] if neg else body
            out.append("[" + ("^" if neg else "") + body.replace("\\", "\\\\") + "]")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "(?s)" + "".join(out)


def match_codes(column: str | Column, patterns: Sequence[str]) -> Column:
    """TRUE when the value matches any of the ``LIKE`` patterns; NULL value gives FALSE."""
    c = F.col(column) if isinstance(column, str) else column
    regex = "|".join(f"(?:{like_to_regex(p)[4:]})" for p in patterns)
    return F.coalesce(c.rlike("(?s)" + regex), F.lit(False))
