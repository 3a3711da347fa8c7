"""Key and code folding.

The source system compares ids and codes case- and blank-insensitively; Spark
compares bytes.  Folding once at load time (upper case, trimmed, blank and the
all-zero GUID turned into NULL) lets every later join use plain equality.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The GUID the source system stores to mean "no id".
ZERO_GUID = "00000000-0000-0000-0000-000000000000"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_guid(c: str | Column) -> Column:
    """True when the text is the all-zero GUID, ignoring case and blanks."""
    return F.upper(F.trim(_col(c))) == F.lit(ZERO_GUID)


def norm_id(c: str | Column) -> Column:
    """Upper-cased, trimmed id; blank or all-zero GUID becomes NULL.  Idempotent."""
    folded = F.upper(F.trim(_col(c)))
    return F.when((folded == "") | (folded == ZERO_GUID), F.lit(None).cast("string")).otherwise(folded)


def norm_code(c: str | Column) -> Column:
    """Upper-cased, trimmed code; blank becomes NULL."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def flag(c: str | Column) -> Column:
    """Y/N indicator folded to upper case and trimmed; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))
