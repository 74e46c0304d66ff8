"""License detection with ordered signature rules, using only built-in DataFrame functions.

Texts are tokenized so that matching ignores case, punctuation, comment markers and line breaks. A
single set intersection finds the keywords in each text, and only the rules for those keywords are
evaluated. When detections overlap, the stronger evidence takes precedence.
"""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkroster.llm.corpus import text_or_empty
from sparkroster.llm.license_rules import RULES, Rule

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Double-space words so a match can consume a space on each side without blocking adjacent matches.
_GAP = "  "
_RULE_TABLE = """array<struct<rule: int, label: string, priority: int, keyword: string,
    pattern: string>>"""
_DOCUMENT_KEYS = ("spot", "row")


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Match the license rules against the full text of each document.

    Returns one row per input row, including duplicates and null IDs, with `doc_id`, `n_words` and
    `detections` sorted by position (empty for null or empty text). Each detection has zero-based
    word offsets `start` and `end` (exclusive), its `rule` index, that rule's `label` and
    `priority`, and `is_suppressed`.

    A detection is suppressed if it overlaps one of higher priority or is contained in one of equal
    priority. If span and priority are both equal, the earliest rule takes precedence.
    """
    matches_df = _locate_matches(_match_rules(docs, rules))
    flagged_df = _flag_suppressed(matches_df, sorted({rule.priority for rule in rules}))
    detection = F.struct("start", "end", "rule", "label", "priority", "is_suppressed")
    return (
        flagged_df.groupBy(*_DOCUMENT_KEYS, "doc_id", "n_words")
        .agg(
            F.sort_array(F.collect_list(F.when(F.isnotnull("rule"), detection))).alias(
                "found"
            )
        )
        .select("doc_id", "n_words", F.col("found").alias("detections"))
    )


def _rule_table(rules: Sequence[Rule]) -> Column:
    """Encode the rules as one literal to keep the query plan small regardless of rule count."""
    entries = [
        {
            **rule._asdict(),
            "rule": index,
            "pattern": f" (?:{rule.pattern.replace(' ', _GAP)}) ",
        }
        for index, rule in enumerate(rules)
    ]
    return F.from_json(F.lit(json.dumps(entries)), _RULE_TABLE)


def _match_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per document and matching rule, or one with a null rule if none match.

    `stretches` holds the word counts of alternating unmatched and matched segments, starting with
    the segment before the first match.
    """
    lowercase_text = F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    keywords = F.split(F.lit(" ".join(sorted({rule.keyword for rule in rules}))), " ")
    tokenized_df = docs.select(
        "doc_id", F.regexp_extract_all(lowercase_text, F.lit(WORD), 0).alias("words")
    ).withColumn("keywords", F.array_intersect("words", keywords))

    normalized_text = F.concat(F.lit(" "), F.array_join("words", _GAP), F.lit(" "))
    normalized_df = tokenized_df.select(
        "doc_id",
        "keywords",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(F.size("keywords") > 0, normalized_text).alias("line"),
        # Use `spot` as the shuffle key because it is stable across task retries.
        F.xxhash64("doc_id", F.spark_partition_id()).alias("spot"),
        F.monotonically_increasing_id().alias("row"),
    )

    def is_match(rule: Column) -> Column:
        return F.array_contains("keywords", rule["keyword"]) & F.rlike(
            "line", rule["pattern"]
        )

    def count_words(segment: Column) -> Column:
        num_spaces = F.octet_length(segment) - F.octet_length(
            F.replace(segment, F.lit(" "))
        )
        return (num_spaces / len(_GAP)).cast("bigint")

    def add_lengths(rule: Column) -> Column:
        delimited = F.regexp_replace("line", rule["pattern"], F.lit(";$0;"))
        segment_lengths = F.transform(F.split(delimited, ";"), count_words)
        return rule.dropFields("keyword", "pattern").withField(
            "stretches", segment_lengths
        )

    hits = F.when(
        F.isnotnull("line"),
        F.transform(F.filter(_rule_table(rules), is_match), add_lengths),
    )
    return normalized_df.select(
        *_DOCUMENT_KEYS, "doc_id", "n_words", F.inline_outer(hits)
    )


def _locate_matches(matched_df: DataFrame) -> DataFrame:
    """Return one row per match with `start` and `end`; unmatched documents get null offsets."""
    cumulative_window = Window.partitionBy(*_DOCUMENT_KEYS, "rule").orderBy("turn")
    return (
        matched_df.select("*", F.posexplode_outer("stretches").alias("turn", "length"))
        .drop("stretches")
        .repartition("spot")
        .withColumn("end", F.sum("length").over(cumulative_window))
        .filter(F.isnull("rule") | (F.col("turn") % 2 == 1))
        .withColumn("start", F.col("end") - F.col("length"))
    )


def _flag_suppressed(matches_df: DataFrame, priorities: Sequence[int]) -> DataFrame:
    """Add `is_suppressed` using one window pass per direction to avoid comparing all pairs."""
    preceding_rows = Window.partitionBy(*_DOCUMENT_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = preceding_rows.orderBy("start", F.desc("end"), "rule")
    desc_window = preceding_rows.orderBy(F.desc("start"), "end", F.desc("rule"))
    start = F.col("start")
    end = F.col("end")
    priority = F.col("priority")
    is_suppressed = F.lit(False)
    for level in priorities:
        is_superseded = (
            (F.max(F.when(priority == level, end)).over(asc_window) >= end)
            | (F.max(F.when(priority > level, end)).over(asc_window) > start)
            | (F.min(F.when(priority > level, start)).over(desc_window) < end)
        )
        is_suppressed |= (priority == level) & is_superseded
    return matches_df.withColumn("is_suppressed", is_suppressed.eqNullSafe(True))
