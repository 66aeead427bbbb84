"""Parsing and schema profiling of ticket and payout JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payops.functions.documents import (
    is_valid_json,
    get_member_type,
    outline,
    with_json_members,
)
from payops.functions.measures import all_not_null, null_as_false, safe_divide
from payops.jobs import job
from payops.records.tickets import NO_ID, tickets
from payops.sources.scratch import materialize, resolve_output_folder
from payops.sources.stored import StoredTable
from payops.sources.tables import Source, Tables, open_tables

TYPED_TICKETS_TABLE = "typed_tickets"
QUARANTINE_TABLE = "ticket_quarantine"


@job
def ticket_fields_parse(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse ticket JSON into typed columns, quarantining unparseable documents and order ids.

    Valid tickets go to the typed_tickets table; the rest go to ticket_quarantine with their raw JSON.
    """
    document = F.col("ticket_info")
    parse_state = (
        F.when(F.col("fields").isNull() & ~is_valid_json(document), "no_document")
        .when(~null_as_false(F.col("order_text") != NO_ID), "no_order")
        .when(F.col("order_id").isNull(), "bad_order")
        .otherwise("ok")
    )
    parsed = tickets(open_tables(spark, source).read("ticket")).select(
        "ticket_id",
        parse_state.alias("parse_state"),
        "order_id",
        F.col("order_text").alias("raw_order_id"),
        F.col("client_text").alias("client_id"),
        F.col("reason_text").alias("decline_reason_id"),
        F.col("is_rejected").alias("rejected"),
        "created_at",
        document,
    )
    is_valid = F.col("parse_state").isin("ok", "no_order")
    # Keep raw JSON only for quarantined rows to reduce the size of the deduplication shuffle.
    parsed = parsed.withColumn("ticket_info", F.when(~is_valid, document))
    folder = resolve_output_folder(spark, output)
    typed_table = StoredTable(spark, folder, TYPED_TICKETS_TABLE)
    quarantine_table = StoredTable(spark, folder, QUARANTINE_TABLE)
    typed_table.replace_sifted(
        parsed.distinct(), is_valid, quarantine_table, evidence=["ticket_info"]
    )
    return typed_table.read().unionByName(quarantine_table.read().drop("ticket_info"))


def _count_document_structures(tables: Tables) -> DataFrame:
    """Count ``documents`` per source and JSON structure, so only distinct structures are parsed."""
    ticket_structures, payout_structures = (
        tables.read(table).select(
            "id", F.lit(column).alias("source"), outline(F.col(column))
        )
        for table, column in [("ticket", "ticket_info"), ("withdraw", "extra")]
    )
    structures = (
        ticket_structures.distinct()
        .union(payout_structures)
        .toDF("id", "source", "outline")
    )
    return structures.groupBy("source", "outline").agg(F.count("*").alias("documents"))


def _parse_json_objects(structures: DataFrame) -> DataFrame:
    """Extract the ``members`` of each top-level JSON object and each payout's nested payerInfo."""
    with_top_level = with_json_members(structures, "outer", F.col("outline"))
    payer_info = F.get(
        F.filter("outer", lambda member: member["key"] == "payerInfo"), 0
    )["value"]
    with_nested = with_json_members(
        with_top_level, "inner", F.when(F.col("source") == "extra", payer_info)
    )
    objects = F.stack(F.lit(2), "source", "outer", F.lit("extra.payerInfo"), "inner")
    return with_nested.select(objects.alias("source", "members"), "documents").filter(
        all_not_null("members")
    )


@job
def json_key_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the keys and value types of payout and ticket documents to detect schema drift early.

    ``share`` is the fraction of a source's objects that have the key with that type.
    """
    # Append a null sentinel member to each object to count the objects in the same pass.
    members = F.explode(F.array_append("members", F.lit(None)))
    member = F.col("member")
    counts = materialize(
        _parse_json_objects(_count_document_structures(open_tables(spark, source)))
        .select("source", members.alias("member"), "documents")
        .groupBy(
            "source",
            member["key"].alias("json_key"),
            get_member_type(member).alias("value_type"),
        )
        .agg(F.sum("documents").alias("documents"))
    )
    # Safe to broadcast: there is one row for each of the three sources.
    totals = counts.filter(~all_not_null("json_key")).select(
        "source", F.col("documents").alias("objects")
    )
    return (
        counts.filter(all_not_null("json_key"))
        .join(F.broadcast(totals), "source")
        .select(*counts.columns, safe_divide("documents", "objects").alias("share"))
    )
