"""Sales restatements. A delivery resends whole distributor-days; the highest delivery id takes precedence."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.columns import AMOUNT, CHANNEL, CODE, DATE, DISTRIBUTOR, UNKNOWN
from starmart.functions.amounts import sum_if
from starmart.functions.dates import is_dated, month_id
from starmart.operators.frames import union_all, filter_without_pushdown
from starmart.operators.skew import join_lookup
from starmart.plans.mart import count_and_total
from starmart.sources.scratch import stage
from starmart.sources.tables import (
    Stored,
    Table,
    cluster_for_write,
    prune_to_affected_partitions,
    log_stored,
)

DELIVERY = "delivery_id"
_DAY_KEY = [DISTRIBUTOR, "day"]
_PARTITION = "sale_month"


@dataclass(frozen=True)
class CorrectedSales:
    """A sales table, partitioned by month, into which corrections are merged.

    Both the extract and the corrections must be in the format returned by ``parse_sales``.
    """

    spark: SparkSession
    location: str

    @property
    def sales(self) -> Table:
        return Table(self.spark, self.location, "sales")

    @property
    def rejected(self) -> Table:
        return Table(self.spark, self.location, "rejected_restatements")

    def load(self, sales: DataFrame) -> Stored:
        """Overwrite the table with a full extract. Extract rows have a null delivery id."""
        extract = _with_day_and_partition(sales).withColumn(
            DELIVERY, F.lit(None).cast("long")
        )
        return self.sales.replace(cluster_for_write(extract, _PARTITION), _PARTITION)

    def merge(self, restated: DataFrame) -> Stored:
        """Replace the distributor-days that have newer data in ``restated``, rewriting only the affected partitions.

        Pass all lines received so far for each delivery. A day is replaced if its delivery id is higher than the
        stored one, or is equal but has more lines. Replayed and older deliveries are therefore no-ops, regardless
        of arrival order. Lines without a distributor or a date are written to ``rejected``.
        """
        self._keep_rejected(filter_without_pushdown(restated, ~_has_valid_day_key()))

        incoming = _latest_delivery_lines(restated)
        existing = self.sales.read()
        existing_states = _day_states(
            prune_to_affected_partitions(existing, incoming, _PARTITION).where(
                F.isnotnull(DELIVERY)
            ),
            "held",
        )
        changed_days = stage(
            _day_states(incoming, "offered")
            .join(existing_states, [*_DAY_KEY, _PARTITION], "left")
            .where(F.isnull("held") | (F.col("offered") > F.col("held")))
            .select(*_DAY_KEY, _PARTITION)
        )
        unchanged = join_lookup(
            prune_to_affected_partitions(existing, changed_days, _PARTITION),
            changed_days,
            _DAY_KEY,
            "left_anti",
        )
        replacements = join_lookup(
            incoming, changed_days, _DAY_KEY, "left_semi"
        ).select(*existing.columns)
        # Unchanged rows are already clustered by month when read, so writing them back needs no shuffle.
        return self.sales.replace_partitions(
            cluster_for_write(replacements, _PARTITION).unionByName(unchanged),
            _PARTITION,
        )

    def _keep_rejected(self, lines: DataFrame) -> None:
        """Add lines to the rejected table, skipping occurrences that are already stored."""
        if self.rejected.exists():
            existing = self.rejected.read()
            lines = existing.unionByName(
                lines.select(*existing.columns).exceptAll(existing)
            )
        log_stored(self.rejected.replace(lines))


@dataclass(frozen=True)
class SalesHistory:
    """Point-in-time versions of the sales that share a stored extract instead of copying it.

    Each version stores only the corrections in effect at the time and a reference to its base extract.
    """

    spark: SparkSession
    location: str

    @property
    def extracts(self) -> Table:
        return Table(self.spark, self.location, "extracts")

    @property
    def corrections(self) -> Table:
        return Table(self.spark, self.location, "corrections")

    def load(self, sales: DataFrame) -> Stored:
        """Store the base extract for subsequent versions."""
        return self.extracts.replace(_with_day_and_partition(sales), label="kept")

    def record(self, restated: DataFrame) -> int:
        """Store a version with all the corrections received so far, and return its number."""
        extract_version = str(self.extracts.versions()[-1].number)
        return self.corrections.replace(
            _latest_delivery_lines(restated), label=extract_version
        ).version

    def read(self, version: int) -> DataFrame:
        """Read the sales as of ``version``. Later corrections and extracts do not affect the result."""
        corrections = self.corrections.read(version)
        extract_version = next(
            int(v.label) for v in self.corrections.versions() if v.number == version
        )
        corrected_days = corrections.select(*_DAY_KEY).distinct()
        return union_all(
            [
                join_lookup(
                    self.extracts.read(extract_version),
                    corrected_days,
                    _DAY_KEY,
                    "left_anti",
                ),
                corrections,
            ]
        )

    def distributor_totals(self, versions: Sequence[int]) -> DataFrame:
        """Return the sales count and total per distributor for each of ``versions``."""
        sales = union_all(
            [
                self.read(version).withColumn("version", F.lit(version))
                for version in versions
            ]
        )
        return sales.groupBy("version", F.col(DISTRIBUTOR).alias("distributor")).agg(
            *count_and_total()
        )


def restatement_diff(sales: DataFrame, restated: DataFrame) -> DataFrame:
    """Report how a merge would change the line counts and amounts of each restated distributor-day.

    Lines match on code, channel and amount, each at most once. Comparing occurrence counts avoids
    a row-level join between old and new lines.
    """
    new_lines = _latest_delivery_lines(restated)
    old_lines = join_lookup(
        _with_day_and_partition(sales),
        new_lines.select(*_DAY_KEY).distinct(),
        _DAY_KEY,
        "left_semi",
    )
    is_new = F.isnotnull(DELIVERY)
    n_old = F.col("n_old")
    n_new = F.col("n_new")
    line_counts = (
        union_all([new_lines, old_lines])
        .groupBy(*_DAY_KEY, CODE, CHANNEL, AMOUNT)
        .agg(
            F.max(DELIVERY).alias(DELIVERY),
            F.count_if(~is_new).alias("n_old"),
            F.count_if(is_new).alias("n_new"),
            sum_if(~is_new, AMOUNT).alias("old_usd"),
            sum_if(is_new, AMOUNT).alias("new_usd"),
        )
    )
    n_matched = F.least(n_old, n_new)
    return line_counts.groupBy(F.col(DISTRIBUTOR).alias("distributor"), "day").agg(
        F.max(DELIVERY).alias(DELIVERY),
        F.sum(n_matched).alias("n_unchanged"),
        F.sum(n_old - n_matched).alias("n_removed"),
        F.sum(n_new - n_matched).alias("n_added"),
        F.sum("old_usd").alias("old_usd"),
        F.sum("new_usd").alias("new_usd"),
    )


def _with_day_and_partition(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {"day": F.col(DATE).cast("date"), _PARTITION: month_id(F.col(DATE))}
    )


def _has_valid_day_key() -> Column:
    return (F.col(DISTRIBUTOR) != UNKNOWN) & is_dated(F.col(DATE))


def _latest_delivery_lines(restated: DataFrame) -> DataFrame:
    """Return the lines with the highest delivery id per distributor-day, excluding lines with an invalid key."""
    valid_lines = stage(
        filter_without_pushdown(_with_day_and_partition(restated), _has_valid_day_key())
    )
    latest_deliveries = valid_lines.groupBy(*_DAY_KEY).agg(
        F.max(DELIVERY).alias(DELIVERY)
    )
    return join_lookup(
        valid_lines, latest_deliveries, [*_DAY_KEY, DELIVERY], "left_semi"
    )


def _day_states(lines: DataFrame, output_column: str) -> DataFrame:
    """Return each distributor-day's delivery id and line count as a comparable struct in ``output_column``."""
    state = F.struct(F.max(DELIVERY).alias(DELIVERY), F.count("*").alias("n_lines"))
    return lines.groupBy(*_DAY_KEY, _PARTITION).agg(state.alias(output_column))
