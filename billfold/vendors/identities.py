"""Entity resolution for vendor records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    struct,
    to_json,
    translate,
)

from billfold.functions.money import MONEY_SUM
from billfold.functions.text import is_non_empty
from billfold.operators.components import find_connected_components
from billfold.operators.joins import null_safe_join
from billfold.operators.spelling import find_closest_spelling
from billfold.plans.current import get_latest_headers
from billfold.plans.silver import VENDOR, get_distinct_parties
from billfold.sources.scratch import checkpoint

_IGNORED_NAME_CHARS = " .,"


def resolve_identities(headers: DataFrame) -> DataFrame:
    """Map each vendor name and address to its resolved identity.

    Records are linked if they share an address, or if their names match ignoring case, spaces,
    periods and commas. Each connected component is one identity, with its minimum record as the
    canonical name and address.

    The graph's nodes are the normalized names. Each is linked only to the minimum node at the same
    address, so the edge count is linear, not quadratic, in the number of names sharing an address.
    """
    vendor_struct = struct(VENDOR.name, VENDOR.address)
    normalized_name = translate(lower(VENDOR.name), _IGNORED_NAME_CHARS, "")
    # Names that normalize to an empty string must not match, so each such record gets its own node.
    node = coalesce(nullif(normalized_name, lit("")), to_json(vendor_struct))
    named_vendors = get_distinct_parties(headers, VENDOR).filter(
        is_non_empty(VENDOR.name)
    )
    vendors = checkpoint(named_vendors.withColumn("node", node))

    vendors_with_address = vendors.filter(is_non_empty(VENDOR.address))
    min_node_by_address = vendors_with_address.groupBy(VENDOR.address).agg(
        F.min("node").alias("first_node")
    )
    edges = null_safe_join(
        vendors_with_address, min_node_by_address, [VENDOR.address], "inner"
    )
    components = find_connected_components(edges.select("node", "first_node"))

    members = null_safe_join(vendors, components, ["node"]).withColumn(
        "root", coalesce("root", "node")
    )
    identities = members.groupBy("root").agg(
        F.min(vendor_struct).alias("smallest"), count("*").alias("identity_size")
    )
    return null_safe_join(members, identities, ["root"], "inner").selectExpr(
        "vendor_name",
        "vendor_address",
        "smallest.vendor_name AS identity_name",
        "smallest.vendor_address AS identity_address",
        "identity_size",
    )


def aggregate_spend_by_identity(headers: DataFrame) -> DataFrame:
    """Aggregate current invoice count and spend by resolved vendor identity and currency.

    Unlike the vendor chart, this counts every invoice once. Invoices without a vendor name are
    grouped under a null identity.
    """
    vendor_keys = [VENDOR.name, VENDOR.address]
    spend_by_vendor = (
        get_latest_headers(headers, *vendor_keys, "currency", "total_amount")
        .groupBy(*vendor_keys, "currency")
        .agg(count("*").alias("invoices"), F.sum("total_amount").alias("spend"))
    )
    spend_with_identity = null_safe_join(
        spend_by_vendor, resolve_identities(headers), vendor_keys
    )
    return spend_with_identity.groupBy(
        "identity_name", "identity_address", "currency"
    ).agg(
        count_distinct(VENDOR.name).alias("vendor_names"),
        F.sum("invoices").alias("invoice_count"),
        F.sum("spend").cast(MONEY_SUM).alias("total_spend"),
    )


def match_unknown_names(headers: DataFrame, metadata: DataFrame) -> DataFrame:
    """Fuzzy-match extracted vendor names missing from the issuer's metadata to known names."""
    known_names = metadata.select("vendor_name").distinct()
    unknown_names = (
        headers.filter(is_non_empty("vendor_name"))
        .groupBy("vendor_name")
        .agg(count("*").alias("headers"))
    )
    unknown_names = checkpoint(
        null_safe_join(
            unknown_names,
            known_names.withColumn("is_known", lit(True)),
            ["vendor_name"],
        )
        .filter("is_known IS NULL")
        .drop("is_known")
    )
    matches = find_closest_spelling(
        unknown_names, "vendor_name", known_names.toDF("known_name"), "known_name"
    )
    return unknown_names.join(matches, "vendor_name", "left")
