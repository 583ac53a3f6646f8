"""Rank invoices for review by how anomalous they are for their vendor and customer.

Four components are scored, each against the same party's *other* invoices (leave-one-out): the
amount, the weekday, the goods and the vendor-customer pairing. Estimates for a party with little
history are smoothed towards the global statistics, so an invoice isn't flagged just because its
party is new.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    ln,
    log1p,
    rint,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    weekday,
    when,
    xxhash64,
)

from billfold.functions.text import is_non_empty
from billfold.operators.groups import TotalsSpec, with_totals
from billfold.operators.joins import with_scalar_columns, null_safe_join, lookup_join
from billfold.plans.current import (
    EXTRACTION_KEY,
    get_latest_headers,
    get_latest_lines,
    with_file_names,
)
from billfold.sources.scratch import keeping_last_table, materialise

SCORE_COMPONENTS = ("amount", "timing", "goods", "pairing")

_DETAIL_COLUMNS = (
    "vendor_name",
    "customer_name",
    "invoice_date",
    "currency",
    "total_amount",
)
_ROLES = ("vendor", "customer")

# Weight of the global prior, in pseudo-observations, when smoothing a party's statistics.
_PRIOR_WEIGHT = 5
_MIN_VARIANCE = 1e-4


def build_review_queue(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each current invoice with its ``review_rank``, ``anomaly_score`` and ``main_reason``.

    Each component is a z-score, set to 0 if it is negative or can't be computed. The anomaly score
    is the Euclidean norm of the four components, and invoices with equal scores share a rank.
    """
    with keeping_last_table(headers.sparkSession):
        details = materialise(get_latest_headers(headers, *_DETAIL_COLUMNS))
        invoices = details.withColumns(
            {role: _hash_key(f"{role}_name") for role in _ROLES}
        )
        raw_scores = materialise(
            details.join(_score_headers(invoices), "invoice_number", "left").join(
                _score_goods(invoices, lines), "invoice_number", "left"
            )
        )

    scored = _score(raw_scores)
    ranked = lookup_join(
        scored, materialise(_rank_distinct_scores(scored)), "anomaly_score"
    )
    return ranked.select("review_rank", *scored.columns)


def _rank_distinct_scores(scored: DataFrame) -> DataFrame:
    """Rank the distinct scores to avoid a global sort of the invoices.

    Scores are standardised and rounded to three decimals, so even a trillion invoices produce at
    most about two million distinct values.
    """
    higher_scores_window = Window.orderBy(desc("anomaly_score")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_scores_window), lit(0)) + 1
    score_counts = scored.groupBy("anomaly_score").count()
    return score_counts.select("anomaly_score", rank.alias("review_rank"))


def _hash_key(column: str) -> Column:
    """Hash a string column into a compact shuffle key, or null if the value is null or empty."""
    return when(is_non_empty(column), xxhash64(lit(column), column))


def _smoothed_leave_one_out_mean(
    party_sum: Column, own: Column | int, count: Column, prior: Column
) -> Column:
    """Return a party's mean excluding the current row's ``own`` value, smoothed towards ``prior``."""
    return (party_sum - own + _PRIOR_WEIGHT * prior) / (count - 1 + _PRIOR_WEIGHT)


def _log_magnitude_and_sign() -> tuple[Column, Column]:
    """Return the log magnitude of the invoice total and whether the total is a credit."""
    return log1p(F.abs("total_amount")), col("total_amount") < 0


def _score_headers(invoices: DataFrame) -> DataFrame:
    """Compute raw amount, timing and pairing scores for invoices with a vendor or customer.

    Invoices are unpivoted and scored per party, which keeps names and per-party statistics out of
    the shuffles.
    """
    log_amount, is_credit = _log_magnitude_and_sign()
    weekday_spec = TotalsSpec(
        {"invoices": F.count("*"), "dated": F.count("weekday")}
        | {f"day_{day}": count_if(col("weekday") == day) for day in range(7)}
    )
    amount_spec = TotalsSpec(
        {
            "priced": F.count(log_amount),
            "credits": count_if(is_credit),
            "size_sum": F.sum(log_amount),
            "square_sum": F.sum(log_amount * log_amount),
        },
        within=["currency"],
    )
    pair_spec = TotalsSpec({"invoices": F.count("*")}, within=["seller"])

    with_weekday = invoices.withColumn("weekday", weekday("invoice_date"))
    party_rows = with_weekday.selectExpr(
        "invoice_number",
        "weekday",
        "currency",
        "total_amount",
        "stack(2, vendor, true, NULL, customer, false, vendor) AS (party, is_vendor, seller)",
    ).dropna(subset="party")
    party_rows = with_totals(
        party_rows, "party", habits=weekday_spec, amounts=amount_spec, pair=pair_spec
    )
    party_rows = with_scalar_columns(
        party_rows, with_weekday.agg(weekday_spec.record().alias("all_habits"))
    )
    currency_stats = with_weekday.groupBy("currency").agg(
        amount_spec.record().alias("all_amounts")
    )
    party_rows = null_safe_join(party_rows, materialise(currency_stats), ["currency"])

    is_vendor = col("is_vendor")
    invoice_stats = party_rows.groupBy("invoice_number").agg(
        avg(_score_amount(col("amounts"), col("all_amounts"))).alias("amount"),
        avg(_score_timing(col("habits"), col("all_habits"))).alias("timing"),
        F.max(when(is_vendor, col("habits.invoices"))).alias("of_vendor"),
        F.max(when(~is_vendor, col("habits.invoices"))).alias("of_customer"),
        F.max(when(~is_vendor, col("pair.invoices"))).alias("of_pair"),
    )
    vendor_share = col("of_vendor") / invoices.agg(F.count("*")).scalar()
    pair_probability = _smoothed_leave_one_out_mean(
        col("of_pair"), 1, col("of_customer"), vendor_share
    )
    return invoice_stats.select(
        "invoice_number", "amount", "timing", (-ln(pair_probability)).alias("pairing")
    )


def _score_amount(party_stats: Column, global_stats: Column) -> Column:
    """Score how far a total deviates from the party's other totals in the same currency.

    The score is the absolute z-score of the log magnitude plus the negative log probability of
    the sign.
    """
    log_amount, is_credit = _log_magnitude_and_sign()
    contributions = {
        "size_sum": log_amount,
        "square_sum": log_amount * log_amount,
        "credits": is_credit.cast("int"),
    }
    priors = {
        name: try_divide(global_stats[name], global_stats["priced"])
        for name in contributions
    }
    mean, mean_square, credit_share = (
        _smoothed_leave_one_out_mean(
            party_stats[name], contribution, party_stats["priced"], priors[name]
        )
        for name, contribution in contributions.items()
    )
    stddev = sqrt(greatest(mean_square - mean * mean, lit(_MIN_VARIANCE)))
    sign_probability = when(is_credit, credit_share).otherwise(1 - credit_share)
    return F.abs(log_amount - mean) / stddev - ln(sign_probability)


def _score_timing(party_stats: Column, global_stats: Column) -> Column:
    """Return the negative log probability of the weekday, given the party's other invoices."""

    def get_weekday_count(stats: Column) -> Column:
        return array(*(stats[f"day_{day}"] for day in range(7)))[col("weekday")]

    prior = try_divide(get_weekday_count(global_stats), global_stats["dated"])
    return -ln(
        _smoothed_leave_one_out_mean(
            get_weekday_count(party_stats), 1, party_stats["dated"], prior
        )
    )


def _score_goods(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Score each invoice by the mean negative log probability of its items for its parties."""
    item_key = _hash_key("description").alias("item")
    items = get_latest_lines(with_file_names(lines).select(*EXTRACTION_KEY, item_key))
    invoice_items = lookup_join(
        items, invoices.select("invoice_number", *_ROLES), "invoice_number", "inner"
    )
    invoice_items = materialise(
        invoice_items.drop("extracted_at", "file_name").dropna(subset="item")
    )

    def explode_parties(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("party", explode(array(*_ROLES)))
        return exploded.drop(*_ROLES).dropna(subset="party")

    # Join the item counts before exploding each line into a vendor row and a customer row.
    item_counts = materialise(
        explode_parties(invoice_items)
        .groupBy("item")
        .agg(F.count("*").alias("of_item"))
    )
    count_agg = {"trades": F.count("*")}
    with_counts = with_totals(
        explode_parties(lookup_join(invoice_items, item_counts, "item")),
        "party",
        stored=explode_parties(invoice_items),
        own=TotalsSpec(count_agg),
        same=TotalsSpec(count_agg, within=["item"]),
    )
    prior = col("of_item") / item_counts.agg(F.sum("of_item")).scalar()
    probability = _smoothed_leave_one_out_mean(
        col("same.trades"), 1, col("own.trades"), prior
    )
    item_scores = with_counts.select(
        "invoice_number", (-ln(probability)).alias("surprise")
    )
    return item_scores.groupBy("invoice_number").agg(avg("surprise").alias("goods"))


def _score(raw_scores: DataFrame) -> DataFrame:
    """Standardise and combine the components, rounding so summation order doesn't affect ranks."""
    component_stats = raw_scores.agg(
        *(avg(name).alias(f"{name}_mean") for name in SCORE_COMPONENTS),
        *(
            F.round(stddev_pop(name), 9).alias(f"{name}_spread")
            for name in SCORE_COMPONENTS
        ),
    )

    def standardise(name: str) -> Column:
        z_score = try_divide(col(name) - col(f"{name}_mean"), f"{name}_spread")
        return _round_to_thousandths(greatest(z_score, lit(0.0))).alias(f"{name}_score")

    scores = {name: col(f"{name}_score") for name in SCORE_COMPONENTS}
    l2_norm = _round_to_thousandths(
        sqrt(sum(score * score for score in scores.values()))
    )
    top_component = greatest(
        *(
            struct(scores[name].alias("score"), lit(name).alias("name"))
            for name in SCORE_COMPONENTS
        )
    )
    return (
        with_scalar_columns(raw_scores, component_stats)
        .select("invoice_number", *_DETAIL_COLUMNS, *map(standardise, SCORE_COMPONENTS))
        .withColumn("anomaly_score", l2_norm)
        .withColumn(
            "main_reason", when(col("anomaly_score") > 0, top_component["name"])
        )
    )


def _round_to_thousandths(value: Column) -> Column:
    return rint(value * 1000) / 1000
