"""Corrections for the sales errors found by the audits. The bronze layer keeps the values as reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CODE, DATE, SALE_DATE
from starmart.functions.dates import or_default_date
from starmart.functions.free_dates import parse_free_form_date
from starmart.operators.skew import join_lookup
from starmart.plans.bronze import BAD_DATE
from starmart.plans.mart import SalesMart
from starmart.quality import identities, senders
from starmart.sources.scratch import stage


def apply_sales_repairs(mart: SalesMart, channel_dim: DataFrame) -> DataFrame:
    """Return one corrected row per parsed sale in ``mart``, with ``repairs`` listing the changed fields.

    Ambiguous dates from day-first distributors are parsed as day-first, and unparseable dates are retried with the
    lenient parser. Amounts with decimal commas or accounting parentheses are reparsed. Distributor names map to their
    most frequent spelling, and channels missing from ``channel_dim`` map to the closest match. Repairs are independent
    because each is derived from the sales as reported, and they are applied through lookups to avoid shuffling sales.
    """
    day_first_distributors = senders.profile_date_formats(mart.sales).where(
        "likely_day_first"
    )
    name_corrections = identities.cluster_distributor_names(mart).where(
        F.col("distributor") != F.col("canonical_name")
    )
    distributor_lookup = day_first_distributors.select(
        "distributor", "likely_day_first"
    ).join(
        name_corrections.select("distributor", "canonical_name"), "distributor", "full"
    )
    channel_lookup = (
        identities.match_unlisted_channels(mart, channel_dim)
        .select("channel", "suggested_channel")
        .dropna()
    )
    sales = join_lookup(
        join_lookup(mart.sales, stage(distributor_lookup), ["distributor"]),
        stage(channel_lookup),
        ["channel"],
    )

    swapped_date = F.make_date(F.year(DATE), F.dayofmonth(DATE), F.month(DATE)).cast(
        "timestamp_ntz"
    )
    needs_swap = F.col("likely_day_first") & (
        senders.classify_date_format() == "ambiguous"
    )
    lenient_date = or_default_date(parse_free_form_date(F.col(SALE_DATE)))
    corrections = {
        "date": (
            DATE,
            F.when(needs_swap, swapped_date).when(F.col(BAD_DATE), lenient_date),
        ),
        "amount": (AMOUNT, senders.corrected_amount()),
        "distributor": ("distributor", F.col("canonical_name")),
        "channel": ("channel", F.col("suggested_channel")),
    }
    repaired = sales.select(
        CODE,
        F.struct(*(column for column, _ in corrections.values())).alias("reported"),
        *(
            F.coalesce(value, column).alias(column)
            for column, value in corrections.values()
        ),
    )
    changed_fields = (
        F.when(F.col(column) != F.col("reported")[column], name)
        for name, (column, _) in corrections.items()
    )
    return repaired.select(
        DATE,
        CODE,
        "distributor",
        "channel",
        AMOUNT,
        F.concat_ws(",", *changed_fields).alias("repairs"),
    )
