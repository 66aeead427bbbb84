"""Extract recurring templates from failure messages that match no classification rule.

Templates are built in two steps. First, variable values such as numbers and addresses are masked
to produce a normalized pattern (the ``shape`` column). Patterns that differ in only one token are
then merged into a template with ``<*>`` at that position. Both steps use aggregations, avoiding
pairwise message comparisons.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.measures import safe_divide
from payops.jobs import job
from payops.operators.skew import salted_lookup_join
from payops.records.causes import MESSAGE_CAUSES, message_cause
from payops.records.orders import read_payins
from payops.sources.scratch import materialize
from payops.sources.tables import Source, Tables, open_tables

WILDCARD = "<*>"

# Shorter patterns would become too generic if a token were replaced with a wildcard.
MIN_WORDS_TO_MERGE = 3

# (regex, replacement) pairs, applied in order to the lowercased message. The last one collapses
# consecutive repeats of a token sequence, such as those in a stack trace.
_MASKS = (
    (r"(?<![\w.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)++", "<email>"),
    (r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}\b", "<ip>"),
    (r"(?<![\w-])(?=[a-f-]*+[0-9])(?=[0-9-]*+[a-f])[0-9a-f-]{8,}+\b", "<id>"),
    (r"[0-9]++(?:[.,:/-][0-9]++)*+", "<n>"),
    (r"\s++|\z", " "),
    (r"(?<!\S)((?:\S++ ){2,8}?)\1++", "$1"),
)
_PLACEHOLDER = r"<(?:email|ip|id|n|\*)>"


def _normalize_message(message: Column) -> Column:
    normalized = F.lower(message)
    for regex, replacement in _MASKS:
        normalized = F.regexp_replace(normalized, regex, replacement)
    return F.trim(normalized)


def _occurrence_aggregates() -> list[Column]:
    """Return aggregates that roll up invoice counts, first/last seen times and an example."""
    return [
        F.sum("invoices").alias("invoices"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example").alias("example"),
    ]


def _get_unclassified_patterns(tables: Tables) -> DataFrame:
    """Return message patterns for unsuccessful payins that match no known error code or phrase."""
    message = F.col("fail_cause")
    is_unclassified = (
        ~F.col("is_success") & message.rlike(r"\S") & message_cause(message).isNull()
    )
    # Masking costs more than a shuffle, so group first and mask each distinct message once.
    return (
        read_payins(tables)
        .filter(is_unclassified)
        .join(tables.lookup("error_code_list"), "error_code", "left_anti")
        .groupBy(message.alias("example"))
        .agg(
            F.count("*").alias("invoices"),
            F.min("created_at").alias("first_seen"),
            F.max("created_at").alias("last_seen"),
        )
        .groupBy(_normalize_message(F.col("example")).alias("shape"))
        .agg(*_occurrence_aggregates())
    )


def _find_wildcard_positions(patterns: DataFrame, min_variants: int) -> DataFrame:
    """Return each pattern's most variable token position (``place``), if it has enough variants."""
    hashes = F.transform(
        F.split("shape", " "), lambda token, pos: F.xxhash64(pos, token)
    )
    combined_hash = F.aggregate(
        "hashes", F.lit(0).cast("bigint"), lambda acc, h: acc.bitwiseXOR(h)
    )
    # XORing out one token's hash gives a fixed-size key for the remaining tokens.
    tokens = materialize(
        patterns.select(F.xxhash64("shape").alias("shape_id"), hashes.alias("hashes"))
        .filter(F.size("hashes") >= MIN_WORDS_TO_MERGE)
        .withColumn("whole", combined_hash)
        .select("shape_id", "whole", F.posexplode("hashes").alias("place", "hash"))
        .select(
            "shape_id", "place", F.col("whole").bitwiseXOR(F.col("hash")).alias("rest")
        )
    )
    variant_counts = (
        tokens.groupBy("rest").count().filter(F.col("count") >= min_variants)
    )
    position = F.max_by("place", F.struct("count", "place")).alias("place")
    return (
        salted_lookup_join(tokens, variant_counts, ["rest"])
        .groupBy("shape_id")
        .agg(position)
    )


def _longest_phrase(template: Column) -> Column:
    phrases = F.transform(F.split(template, _PLACEHOLDER), lambda text: F.trim(text))
    with_lengths = F.transform(
        phrases, lambda text: F.struct(F.length(text), text.alias("text"))
    )
    return F.array_max(with_lengths)["text"]


@job
def fail_message_templates(
    spark: SparkSession, source: Source, min_invoices: int = 2, min_variants: int = 4
) -> DataFrame:
    """Find recurring templates in unclassified failure messages as candidates for new rules.

    ``phrase`` is the template's longest literal substring, which a new rule could match on.
    ``resembles`` is the cause whose rule would match if case and whitespace were normalized.
    ``share`` is the template's fraction of all unclassified messages.
    """
    patterns = materialize(_get_unclassified_patterns(open_tables(spark, source)))
    tokens = F.transform(
        F.split("shape", " "),
        lambda token, pos: F.when(pos == F.col("place"), WILDCARD).otherwise(token),
    )
    templates = (
        patterns.withColumn("shape_id", F.xxhash64("shape"))
        .join(_find_wildcard_positions(patterns, min_variants), "shape_id", "left")
        .withColumn("template", F.array_join(tokens, " "))
        .groupBy("template")
        .agg(*_occurrence_aggregates())
    )
    template = F.col("template")
    lower_case_rules = {
        phrase.lower(): cause for phrase, cause in MESSAGE_CAUSES.items()
    }
    return (
        templates.filter(F.col("invoices") >= min_invoices)
        .withColumn(
            "share", safe_divide("invoices", patterns.agg(F.sum("invoices")).scalar())
        )
        .withColumn("phrase", _longest_phrase(template))
        .withColumn("resembles", message_cause(template, lower_case_rules))
        .orderBy(F.desc("invoices"), "template")
    )
