"""SQL text helpers for the DuckDB statements that restate each query.

They spell the same normalisation rules as :mod:`medledger.functions` in SQL.
"""

ZERO_GUID = "00000000-0000-0000-0000-000000000000"


def nid(col: str) -> str:
    """Folded id: upper-cased, trimmed; blank or all-zero GUID gives NULL."""
    return f"(CASE WHEN upper(trim({col})) IN ('', '{ZERO_GUID}') THEN NULL ELSE upper(trim({col})) END)"


def ncode(col: str) -> str:
    return f"nullif(upper(trim({col})), '')"


def flag(col: str) -> str:
    return f"upper(trim({col}))"


def d8(col: str) -> str:
    """yyyyMMdd text to DATE; blank or invalid text gives NULL."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '[0-9]{{8}}') "
            f"THEN CAST(try_strptime(trim({col}), '%Y%m%d') AS DATE) END)")


def age(dob: str, on: str) -> str:
    """Completed years from dob to on (both DATE)."""
    return (f"(year({on}) - year({dob}) - CASE WHEN month({on}) * 100 + day({on}) "
            f"< month({dob}) * 100 + day({dob}) THEN 1 ELSE 0 END)")


def hundredths(num: str, den: str) -> str:
    """num/den*100 in hundredths, rounded half up, integer arithmetic."""
    return f"(CASE WHEN ({den}) > 0 THEN (({num}) * 20000 + ({den})) // (2 * ({den})) END)"


def pct_text(h: str) -> str:
    return f"(CASE WHEN {h} IS NOT NULL THEN printf('%d.%02d%%', {h} // 100, {h} % 100) END)"
