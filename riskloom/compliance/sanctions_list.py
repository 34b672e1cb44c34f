"""The sanctions list, kept up to date from the OFAC and UN feeds."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.grading import first_matching_label
from riskloom.plans.context import JobContext, compute_counters
from riskloom.plans.intake import feed_run
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table
from riskloom.sources.feeds import (
    DELIVERY_ORDER,
    Feed,
    ParsedFeeds,
    parse_feeds,
    parse_strict_date,
)
from riskloom.sources.tables import Source

JOB_ID = "sanctions_list_merge"
ENTRY_FIELDS = ("entity_name", "entity_type", "effective_date", "sanction_type")

SANCTIONS_LIST = Table(
    "sanctions_lists",
    """entity_name string, list_source string, entity_type string, aliases string, jurisdiction string,
    sanction_type string, effective_date date, confidence_score double""",
    keys=("entity_name", "list_source"),
)
MERGE_LOG = replace(
    SANCTIONS_LIST,
    name="sanctions_list_merges",
    columns=f"{SANCTIONS_LIST.columns}, merge_action string",
)
_DELIVERY_SCHEMA = "received_at: timestamp, payload_id: bigint, position: int"
LISTING_HISTORY = Table(
    "history/sanctions_listings",
    f"""entity_name string, list_source string, first struct<{_DELIVERY_SCHEMA}, entity_type: string, sanction_type: string>,
    last struct<{_DELIVERY_SCHEMA}, effective_date: date>""",
    keys=SANCTIONS_LIST.keys,
)


def _listing_struct(
    name: Column, entity_type: Column, listed_on: Column, sanction_type: Column
) -> Column:
    values = name, entity_type, parse_strict_date(listed_on), sanction_type
    return F.struct(*(value.alias(field) for value, field in zip(values, ENTRY_FIELDS)))


FEEDS = (
    Feed(
        "OFAC",
        "entities",
        "name string, type string, date string, sanction_type string",
        lambda entry: _listing_struct(
            entry["name"], entry["type"], entry["date"], entry["sanction_type"]
        ),
    ),
    Feed(
        "UN",
        "results",
        "name string, listed_on string",
        lambda entry: _listing_struct(
            entry["name"],
            F.lit("INDIVIDUAL"),
            entry["listed_on"],
            F.lit("ASSET_FREEZE"),
        ),
    ),
)


def parse_listings(payloads: DataFrame) -> ParsedFeeds:
    return parse_feeds(payloads, FEEDS, required=ENTRY_FIELDS)


def get_first_and_last_listings(
    listings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Return each entry's `first` and `last` listing across `listings` and `history`, an optional previous result.

    The aggregation is idempotent and independent of ingestion order.
    """
    candidates = listings.select(
        "entity_name",
        F.col("feed").alias("list_source"),
        F.struct(*DELIVERY_ORDER, "entity_type", "sanction_type").alias("first"),
        F.struct(*DELIVERY_ORDER, "effective_date").alias("last"),
    )
    candidates = candidates if history is None else candidates.unionByName(history)
    return candidates.groupBy(*SANCTIONS_LIST.keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )


def merge_listings(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of `get_first_and_last_listings` into the existing list and add each entry's `merge_action`.

    A new entry takes its attributes from its first listing. After that, only `effective_date` is updated, using the
    latest listing.
    """
    joined = existing.withColumn("is_stored", F.lit(True)).join(
        updates, list(SANCTIONS_LIST.keys), "full"
    )
    is_new = F.isnull("is_stored")
    merged_columns = {
        "entity_type": F.when(is_new, F.col("first.entity_type")).otherwise(
            F.col("entity_type")
        ),
        "sanction_type": F.when(is_new, F.col("first.sanction_type")).otherwise(
            F.col("sanction_type")
        ),
        "effective_date": F.coalesce("last.effective_date", "effective_date"),
        "merge_action": first_matching_label(
            {"INSERTED": is_new, "UPDATED": F.isnotnull("last")}, "KEPT"
        ),
    }
    return MERGE_LOG.conform(joined.withColumns(merged_columns))


def read_merged_list(source: Source) -> DataFrame:
    """Return the source sanctions list merged with all its feeds, without writing to the warehouse."""
    listings = parse_listings(source.read_optional("landed_feeds").rows).entries
    return merge_listings(
        source.read("sanctions_lists"), get_first_and_last_listings(listings)
    )


def run_list_merge(context: JobContext, period: Period = ALL_DAYS) -> Report:
    """Ingest sanctions feeds landed since the period start and merge the full listing history into the source list.

    The list is rebuilt from the current source rows, so upstream edits take effect. Missing feeds are not an error.
    """
    warehouse = context.warehouse
    with feed_run(context, JOB_ID, period) as (payloads, report):
        parsed = parse_listings(payloads).materialized()
        context.together(
            lambda: warehouse.publish(
                LISTING_HISTORY,
                get_first_and_last_listings(
                    parsed.entries, warehouse.read(LISTING_HISTORY)
                ),
            ),
            lambda: context.quarantine("sanctions_payloads", parsed.skipped),
        )
        warehouse.publish(
            MERGE_LOG,
            merge_listings(
                context.source.read("sanctions_lists"), warehouse.read(LISTING_HISTORY)
            ),
        )
        merged = warehouse.read(MERGE_LOG)
        warehouse.publish(SANCTIONS_LIST, merged)
        counters = {
            action.lower(): f"count_if(merge_action = '{action}')"
            for action in ("INSERTED", "UPDATED")
        }
        report.update(compute_counters(merged, counters))
    return report
