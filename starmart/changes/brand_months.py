"""Monthly brand sales, maintained incrementally per batch. The result always matches a full rebuild."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import CODE, DATE, N_SALES, PRODUCT_NAME, TOTAL
from starmart.functions.amounts import to_cents
from starmart.functions.dates import month_id, utc_day
from starmart.functions.members import split_brand_and_flavor, clean_product_name
from starmart.operators.frames import union_all
from starmart.plans.bronze import parse_sales
from starmart.plans.mart import count_and_total, summed_totals
from starmart.sources.inputs import feed_as_extract
from starmart.sources.tables import Table, log_stored

log = logging.getLogger(__name__)

_MONTH_KEY = ["year", "month"]

# Store the exact total alongside the one rounded to cents, so rounding errors do not accumulate across batches.
_EXACT_TOTAL = "exact_usd"


class Batch(NamedTuple):
    """Cleaned sales applied as a unit. A batch that gains rows is resubmitted with a higher ``revision``."""

    name: str
    sales: DataFrame
    revision: int = 0


@dataclass(frozen=True)
class MonthlyBrandSales:
    """The monthly brand sales table and the state needed to update it without rereading historical sales."""

    spark: SparkSession
    location: str

    @property
    def table(self) -> Table:
        return Table(self.spark, self.location, "sales_by_brand_month")

    @property
    def contributions(self) -> Table:
        """State table with the totals and preferred product name per batch, product code and month."""
        return Table(self.spark, self.location, "product_months")

    def read(self) -> DataFrame:
        return self.table.read().drop(_EXACT_TOTAL)

    def apply(self, batch: Batch) -> bool:
        """Merge a batch, replacing its earlier revision. Return False if this or a later revision is already applied.

        The batch name and revision are committed with the table, so all batches can be replayed after a failure.
        """
        labels = self.table.labels()
        revisions = {
            name: int(revision)
            for name, revision in (label.rsplit("_", 1) for label in labels)
        }
        if batch.revision <= revisions.get(batch.name, -1):
            log.info("Batch %s is applied already", batch.name)
            return False

        label = f"{batch.name}_{batch.revision}"
        # Partition by batch sequence number so that a retry overwrites the previous attempt.
        batch_metadata = {"label": F.lit(label), "place": F.lit(len(labels))}
        self.contributions.replace_partitions(
            _aggregate_product_months(batch.sales).withColumns(batch_metadata), "place"
        )

        inclusion_flags = {
            "was_in": _matches_revisions(revisions),
            "is_in": _matches_revisions(revisions | {batch.name: batch.revision}),
        }
        merge_inputs = [
            _compute_deltas(self.contributions.read().withColumns(inclusion_flags))
        ]
        if labels:
            merge_inputs.append(
                self.table.read().withColumn(TOTAL, F.col(_EXACT_TOTAL))
            )
        merged = (
            union_all(merge_inputs)
            .groupBy("brand_name", *_MONTH_KEY)
            .agg(*summed_totals())
        )
        monthly_totals = merged.where(F.col(N_SALES) > 0).withColumns(
            {_EXACT_TOTAL: F.col(TOTAL), TOTAL: to_cents(TOTAL)}
        )
        log_stored(self.table.replace(monthly_totals, label=label))
        return True


def monthly_batches(feed: DataFrame) -> Iterator[Batch]:
    """Yield one batch per UTC month of ``sent_at``, oldest first, each named ``yyyy-MM``.

    The revision is the month's row count, so late-arriving rows cause the month to be reapplied.
    """
    for sent_month, n_lines in sorted(
        feed.groupBy(month_id(utc_day(F.col("sent_at")))).count().collect()
    ):
        year, month = divmod(sent_month, 100)
        start = datetime(year, month, 1, tzinfo=UTC)
        end = datetime(year + month // 12, month % 12 + 1, 1, tzinfo=UTC)
        # Duplicates of a line have the same sent_at, so they land in the same batch.
        lines = feed.where((F.col("sent_at") >= start) & (F.col("sent_at") < end))
        yield Batch(
            f"{year:04d}-{month:02d}", parse_sales(feed_as_extract(lines)), n_lines
        )


def _matches_revisions(revisions: Mapping[str, int]) -> Column:
    return F.col("label").isin(
        [f"{name}_{revision}" for name, revision in revisions.items()]
    )


def _aggregate_product_months(sales: DataFrame) -> DataFrame:
    month_columns = [F.year(DATE).alias("year"), F.month(DATE).alias("month")]
    totals_by_name = sales.groupBy(CODE, PRODUCT_NAME, *month_columns).agg(
        *count_and_total()
    )
    name = clean_product_name(F.col(CODE), F.col(PRODUCT_NAME))
    return totals_by_name.groupBy(CODE, *_MONTH_KEY).agg(
        F.min(name).alias("name"), *summed_totals()
    )


def _compute_deltas(contributions: DataFrame) -> DataFrame:
    """Compute signed deltas by brand and month between the previous (``was_in``) and new (``is_in``) state.

    Removed contributions are subtracted from the product's old brand, and new ones are added to its new brand.
    Retained contributions emit both deltas if the brand has changed, and none otherwise.
    """
    was_included = F.col("was_in")
    is_included = F.col("is_in")
    old_brand, _ = split_brand_and_flavor(F.min(F.when(was_included, F.col("name"))))
    new_brand, _ = split_brand_and_flavor(F.min(F.when(is_included, F.col("name"))))
    brands = contributions.groupBy(CODE).agg(
        old_brand.alias("old_brand"), new_brand.alias("new_brand")
    )

    measures = (N_SALES, TOTAL)
    retraction = F.struct(
        F.col("old_brand").alias("brand_name"),
        *((-F.col(name)).alias(name) for name in measures),
    )
    addition = F.struct(F.col("new_brand").alias("brand_name"), *measures)
    return (
        contributions.join(brands, CODE)
        .where(
            (was_included != is_included) | (F.col("old_brand") != F.col("new_brand"))
        )
        .select(
            *_MONTH_KEY,
            F.inline(
                F.array_compact(
                    F.array(
                        F.when(was_included, retraction), F.when(is_included, addition)
                    )
                )
            ),
        )
    )
