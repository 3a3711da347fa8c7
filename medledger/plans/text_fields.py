"""Extract the text between a start tag and an end tag from every row of a text table.

Tags match ignoring case and literally (no pattern characters).  From the
first start tag at or after ``start_pos`` to the first end tag after it; every
further start tag inside is removed, spaces are stripped at both ends (other
white space stays), spaces can optionally be removed altogether, and at most
``max_chars`` characters are kept.  A missing start or end tag gives NULL.

It is one regular-expression projection per row: no shuffle, no Python.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.operators.tables import publish
from medledger.session import output_dir
from medledger.sources.tables import ClinicalTables

MAX_CHARS = 8000


def _quote(tag: str) -> str:
    """The tag as a literal Java regular expression."""
    return re.sub(r"([\\.^$|?*+()\[\]{}])", r"\\\1", tag)


def tagged_value(text: Column, start_tag: str, end_tag: str | None, remove_spaces: bool = False,
                 start_pos: int = 1, max_chars: int = MAX_CHARS) -> Column:
    """The value between the tags (end of text when ``end_tag`` is None), or NULL."""
    s = _quote(start_tag)
    tail = "(.*)$" if end_tag is None else f"(.*?){_quote(end_tag)}"
    pattern = f"(?is){s}{tail}"
    scoped = text if start_pos <= 1 else F.substring(text, start_pos, 1 << 30)
    found = scoped.rlike(pattern)
    inner = F.regexp_extract(scoped, pattern, 1)
    cleaned = F.trim(F.regexp_replace(inner, f"(?i){s}", ""))
    if remove_spaces:
        cleaned = F.regexp_replace(cleaned, " ", "")
    return F.when(found, F.substring(cleaned, 1, max_chars))


def extract_tagged_fields(df: DataFrame, column: str, specs: dict[str, dict], keep: list[str]) -> DataFrame:
    """One output column per spec: ``{name: {start_tag, end_tag, remove_spaces, start_pos}}``."""
    return df.select(*keep, *[tagged_value(F.col(column), **spec).alias(name) for name, spec in specs.items()])


def page_titles(pages: DataFrame) -> DataFrame:
    """The title of every page."""
    return extract_tagged_fields(pages, "html", {"title": {"start_tag": "<title>", "end_tag": "</title>"}},
                                 ["page_id"])


def run_extract_tagged_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    out = page_titles(ClinicalTables(spark, base_dir).raw("pages"))
    return publish(out, output_dir(spark, "page_titles", base_dir))


EXTRACT_TAGGED_FIELDS_SQL = r"""
SELECT page_id,
       CASE WHEN regexp_matches(html, '(?is)<title>(.*?)</title>')
            THEN left(trim(regexp_replace(regexp_extract(html, '(?is)<title>(.*?)</title>', 1), '(?i)<title>', '', 'g')),
                      8000) END AS title
FROM pages
"""
