"""The warehouse copy of the customer profiles, updated with sanctions and KYC results."""

from pyspark.sql import DataFrame

from riskloom.operators.merge import update_from
from riskloom.plans.context import JobContext
from riskloom.sinks.warehouse import Table
from riskloom.sources.schemas import SCHEMAS

PROFILES = Table(
    "customer_profiles", SCHEMAS["customer_profiles"], keys=("customer_id",)
)
WRITEBACK_COLUMNS = ("sanction_status", "risk_rating", "last_kyc_update")


def update_profiles(context: JobContext, *updates: DataFrame) -> None:
    """Refresh profiles from the source, preserve existing write-back values, and apply the updates."""
    profiles = context.source.read("customer_profiles")
    for update in (
        context.warehouse.read(PROFILES).select(*PROFILES.keys, *WRITEBACK_COLUMNS),
        *updates,
    ):
        profiles = update_from(profiles, update, PROFILES.keys)
    context.warehouse.publish(PROFILES, profiles)
