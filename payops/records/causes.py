"""Classification of payin failures into human-readable causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payops.records.orders import PAYIN_DECLINED, PAYIN_ERROR
from payops.sources.tables import Tables

NO_ERROR_CODE = 0
EXPIRY_CODE = 2009

# Maps failure message substrings to causes; the first match wins.
MESSAGE_CAUSES = {
    "temporarily blocked for": "Temporarily blocked for exceeded spam",
    "requests limit exceeded": "Requests limit exceeded",
    "ip is in API blacklist": "IP is in API Blacklist",
    "suspicious request": "Suspicious Request",
    "primary traffic blocked": "Primary traffic blocked",
    "ip is in Form blacklist": "IP is in Form Blacklist",
}

# Fallback causes for payins with neither an error code nor a failure message.
FALLBACK_CAUSES_BY_STATUS = {
    PAYIN_DECLINED: "No available engines",
    PAYIN_ERROR: "Internal Error",
}

# Default causes for payins that match no error code label or message substring.
EXPIRED = "Order Expired"
UNKNOWN_REASON = "Unknown Reason"
NOT_FAILED = "not failed"


def build_error_code_lookup(rules: DataFrame) -> DataFrame:
    """Return one row per error code with its first rule's ``label`` and its count of ``rules``."""
    return rules.groupBy("error_code").agg(
        F.min_by("label", "rule_no").alias("label"), F.count("*").alias("rules")
    )


def has_error_code() -> Column:
    """Return whether a payin is unsuccessful and has an error code."""
    return ~F.col("is_success") & (F.col("error_code") != NO_ERROR_CODE)


def message_cause(
    message: Column, causes_by_substring: dict[str, str] = MESSAGE_CAUSES
) -> Column:
    """Return the cause for the first listed substring that the message contains, or null."""
    return F.coalesce(
        *(
            F.when(message.contains(substring), cause)
            for substring, cause in causes_by_substring.items()
        )
    )


def with_failure_cause(payins: DataFrame, tables: Tables) -> DataFrame:
    """Add ``failed_cause``, which is null for a success or a null status.

    The order of precedence is: the error code's lookup label, a message substring match, the status
    if both code and message are null, expiry, and a missing engine.
    """
    error_code_lookup = build_error_code_lookup(tables.lookup("error_code_list")).drop(
        "rules"
    )
    code = F.col("error_code")
    message = F.col("fail_cause")
    has_no_error_details = code.isNull() & message.isNull()
    cause = F.coalesce(
        F.col("label"),
        message_cause(message),
        *(
            F.when(has_no_error_details & (F.col("status_id") == status), fallback)
            for status, fallback in FALLBACK_CAUSES_BY_STATUS.items()
        ),
        F.when(code == EXPIRY_CODE, EXPIRED),
        F.when(F.col("is_failure") & ~F.col("is_issued"), UNKNOWN_REASON),
        F.lit(NOT_FAILED),
    )
    labelled = payins.join(error_code_lookup, "error_code", "left")
    return labelled.withColumn(
        "failed_cause", F.when(~F.col("is_success"), cause)
    ).drop("label")
