"""Card holdings and deduplicated customer profiles, with one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.plans.cleaning import PHYSICAL, VIRTUAL
from cohortkit.sources.layer import Layer
from cohortkit.sources.schemas import CARDS, CUSTOMERS

# Placeholder for a missing city or acquisition channel.
UNKNOWN = "desconocido"

# Profile columns, in order of precedence for deduplicating a customer's master records.
_PROFILE = ("registered_at", "birth_date", "city", "acquisition_channel")

_CARD_GROUP = """CASE
    WHEN has_physical AND has_virtual THEN 'physical_and_virtual'
    WHEN has_physical THEN 'physical_only'
    WHEN has_virtual THEN 'virtual_only'
    ELSE 'other' END"""


def physical_cards(silver: Layer) -> DataFrame:
    """Return the physical card records from the silver layer."""
    return silver[CARDS].filter(f"card_type = '{PHYSICAL}'")


def merge_holdings(partial: DataFrame) -> DataFrame:
    """Merge partial ``card_holdings`` rows per customer, unaffected by row order or duplicates."""
    merged = partial.groupBy("customer_id").agg(
        F.bool_or("has_physical").alias("has_physical"),
        F.bool_or("has_virtual").alias("has_virtual"),
        F.min("first_physical_at").alias("first_physical_at"),
        F.min("first_virtual_at").alias("first_virtual_at"),
    )
    return merged.selectExpr(
        "customer_id",
        "has_physical",
        "has_virtual",
        f"{_CARD_GROUP} AS card_group",
        "first_physical_at",
        "first_virtual_at",
    )


def card_holdings(cards: DataFrame) -> DataFrame:
    """Return each cardholder's all-time card type flags, segment and first issue time per type."""
    return merge_holdings(
        cards.filter("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            f"card_type <=> '{PHYSICAL}' AS has_physical",
            f"card_type <=> '{VIRTUAL}' AS has_virtual",
            f"if(card_type = '{PHYSICAL}', issued_at, NULL) AS first_physical_at",
            f"if(card_type = '{VIRTUAL}', issued_at, NULL) AS first_virtual_at",
        )
    )


def customer_profiles(customers: DataFrame) -> DataFrame:
    """Deduplicate master records, keeping the earliest registration for each customer.

    Ties are broken by the remaining profile columns in ascending order. Nulls sort last.
    """
    nulls_last = ", ".join(
        f"{field} IS NULL AS no_{field}, {field}" for field in _PROFILE
    )
    # Aggregate registered_at separately so queries that need only it skip the struct comparison.
    return (
        customers.groupBy("customer_id")
        .agg(
            F.expr(f"min(struct({nulls_last})) AS record"),
            F.min("registered_at").alias("first"),
        )
        .selectExpr(
            "customer_id",
            "first AS registered_at",
            *(f"record.{x}" for x in _PROFILE[1:]),
        )
    )


def virtual_card_accounts(silver: Layer) -> DataFrame:
    """Return holdings and profiles of the study population: known customers with a virtual card."""
    holders = card_holdings(silver[CARDS]).filter("has_virtual")
    return holders.join(customer_profiles(silver[CUSTOMERS]), "customer_id")
