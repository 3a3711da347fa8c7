"""Quality rules whose cutoffs are chosen on labelled documents, under a guaranteed limit of false rejections.

Two base rules always hold: too few words, and too many words in repeated passages.  Further rules
compare a share (symbols, capitals, exclamation marks, repeated lines) with a cutoff.  For every
language, rule and cutoff the labelled good documents that it would reject are counted; the exact
binomial test must show, at a level corrected for all languages, rules and cutoffs, that the true share of
good documents rejected lies below the rule's part of ``max_false_rejection``.  The parts add up, so the
limit holds for all rules together.  Of the cutoffs that pass, the one that catches the most bad documents
per good one lost is taken; a rule that catches none is not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from medledger.llm.corpus import WHITE_SPACE, read_table, saved
from medledger.operators.joins import bounded_broadcast

WINDOW = 5  # words in a passage that counts as repeated when it occurs twice
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
STEPS = 100  # shares are compared in hundredths
RULES = ("symbols", "capitals", "exclamations", "repeated_lines")
GOOD_WEIGHT = 10  # a lost good document outweighs so many caught bad ones
MAX_BROADCAST_STRATA = 10_000


def count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur at least twice; ``hashes`` has one number per window start."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    after = F.zip_with(placed, F.slice(placed, 2, F.size(hashes)),
                       lambda a, b: F.struct(a["h"].alias("h"), a["i"].alias("i"), b["h"].alias("next")))
    # zip_with pads the shorter side with nulls, so the first window has no predecessor.
    both = F.zip_with(after, F.concat(F.array(F.lit(None).cast("long")), F.transform(placed, lambda a: a["h"])),
                      lambda a, before: F.when((a["h"] == a["next"]) | (a["h"] == before), a["i"]))
    starts = F.array_sort(F.array_compact(both))
    gaps = F.zip_with(starts, F.slice(starts, 2, F.size(hashes)),
                      lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def text_features(docs: DataFrame, id_col: str, text_col: str, stratum_col: str) -> DataFrame:
    """Counts per document.  Whole texts are read; nothing is shuffled."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)
    counted = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(stratum_col), F.lit("")).alias("stratum"),
        F.array_remove(F.split(text, "[ \\t\\n\\x0B\\f\\r]+"), "").alias("words"), lines.alias("lines"),
        count_chars(text, "#*$%&|<>").cast("long").alias("n_symbols"),
        count_chars(text, "\\p{Lu}").alias("capitals"), count_chars(text, "!").alias("exclamations"))
    windows = F.transform(F.sequence(F.lit(1), F.size("words") - (WINDOW - 1)), lambda i: F.xxhash64(
        *(F.element_at("words", i + k) for k in range(WINDOW))))
    hashed = counted.withColumn("hashes", F.when(F.size("words") >= WINDOW, windows)
                                .otherwise(F.array().cast("array<long>")))
    return hashed.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        # Most texts repeat no window; only the others are looked at more closely.
        F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), repeated_words(F.col("hashes")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").alias("n_lines"), "capitals", "exclamations")


def steps(part: Column, whole: Column) -> Column:
    """``part`` of ``whole`` in hundredths, rounded down, at most 100."""
    return F.least(F.floor(part * STEPS / F.greatest(whole, F.lit(1))), F.lit(STEPS)).cast("int")


def rule_steps() -> dict[str, Column]:
    return dict(zip(RULES, (steps(F.col("n_symbols"), F.col("word_chars")), steps(F.col("capitals"), F.col("word_chars")),
                            steps(F.col("exclamations"), F.col("word_chars")),
                            steps(F.col("n_dup_lines"), F.col("n_lines")))))


def log_binomial_tail(k: Column, n: Column, p: float) -> Column:
    """log P(X <= k) for X ~ Binomial(n, p), summed term by term on the log scale."""
    odds = F.log(F.lit(p / (1 - p)))

    def add(state, i):
        term = state["term"] + F.log((n - i + 1) / i) + odds
        high, low = F.greatest(state["total"], term), F.least(state["total"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("total"))

    first = n * F.log(F.lit(1 - p))
    upto = F.when(k >= 1, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>"))
    return F.aggregate(upto, F.struct(first.alias("term"), first.alias("total")), add, lambda s: s["total"])


def cutoffs(features: DataFrame, labels: DataFrame, max_false_rejection: float, error: float) -> DataFrame:
    """One row per stratum with a usable rule: stratum and a map from rule to its lowest rejected step."""
    share = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), step.alias("step"))
                                for name, step in rule_steps().items())))
    labelled = features.where(~base_failed()).join(
        labels.where("quality IS NOT NULL").select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id")
    bars = saved(labelled.select("stratum", "good", share.alias("s")).groupBy("stratum", "s.rule", "s.step")
            .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")))
    rule = Window.partitionBy("stratum", "rule")
    above = rule.orderBy(F.desc("step"))
    # Neither number depends on how the labels fall.
    tests = max(1, bars.select("stratum").distinct().count()) * len(RULES) * STEPS
    limit = max_false_rejection / len(RULES)
    tried = (bars.withColumns({"lost": F.sum("good").over(above), "caught": F.sum("bad").over(above),
                               "all_good": F.sum("good").over(rule)})
             .where("step > 0"))
    safe = F.when(F.col("lost") < limit * F.col("all_good"),
                  log_binomial_tail(F.col("lost"), F.col("all_good"), limit) <= F.log(F.lit(error / tests)))
    gain = F.col("caught") - GOOD_WEIGHT * F.col("lost")
    best = (tried.where(safe & (gain > 0)).groupBy("stratum", "rule")
            .agg(F.max(F.struct(gain, "step"))["step"].alias("step")))
    return best.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias("cutoffs"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def quality_verdicts(docs: DataFrame, labels: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05,
                     id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang") -> DataFrame:
    """One row per row of ``docs``: doc_id, its counts, base_failed, kept, and the first rule that rejected it.

    ``labels`` has doc_id and quality (1 good, 0 bad, null ignored).  A null or empty text has no words
    and fails the base rules.  Strata without enough labels get no cutoffs: there only the base rules
    hold.  Repeated rows are judged alike; further columns of ``docs`` are ignored.
    """
    features = saved(text_features(docs, id_col, text_col, stratum_col))
    chosen = bounded_broadcast(saved(cutoffs(features, labels, max_false_rejection, error)), MAX_BROADCAST_STRATA)
    rejected = F.coalesce(*(F.when(step >= F.col("cutoffs")[name], F.lit(name)) for name, step in rule_steps().items()))
    judged = features.join(chosen, "stratum", "left").withColumns(
        {"base_failed": base_failed(), "rejected_by": rejected})
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", (~F.col("base_failed") & F.col("rejected_by").isNull()).alias("kept"),
                         "rejected_by")


def run_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    return quality_verdicts(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
