"""SCD Type 2 history built from snapshots, with one version per change to the tracked columns."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from lossbook.functions.columns import is_distinct_from, surrogate_key
from lossbook.functions.dates import OPEN_END_DATE
from lossbook.operators.merge import merge_upsert

VERSION_ID = "version_id"


@dataclass(frozen=True)
class Scd2:
    """Definition of an SCD2 table: the snapshot columns plus version_id, valid_from and valid_to.

    A key has at most one version per snapshot, so window sizes are bounded by the number of
    snapshots taken.

    Attributes:
        keys: Business key columns that identify the entity.
        tracked: Columns in which a change opens a new version. Comparison is null-safe.
        updated_at: Column with the business time of the record, used as the version's start.
        observed_at: Column with the time at which the snapshot was taken.
    """

    keys: tuple[str, ...]
    tracked: tuple[str, ...]
    updated_at: str
    observed_at: str

    def start(self, snapshot: DataFrame) -> DataFrame:
        """Build the initial history from the first snapshot."""
        return snapshot.select("*", *self._opening(self._version_id()))

    def changes(self, history: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Return the versions that a snapshot closes or opens, to be merged on ``version_id``.

        Unchanged keys, missing keys and snapshots older than the open version produce no rows.
        """
        columns = [*snapshot.columns, VERSION_ID, "valid_from", "valid_to"]
        open_versions = history.filter(col("valid_to").isNull()).select(
            *self.keys, struct(*columns).alias("_open")
        )
        current = col("_open")
        observed = col(self.observed_at)
        last_observed = current[self.observed_at]
        current_values = struct(*(current[name].alias(name) for name in self.tracked))
        has_changed = is_distinct_from(struct(*self.tracked), current_values) & (
            observed >= last_observed
        )

        # A same-day snapshot may include late-arriving rows; derive the new id from the open one.
        same_day_id = when(
            observed == last_observed, surrogate_key(current[VERSION_ID])
        )
        scd_columns = self._opening(coalesce(same_day_id, self._version_id()))
        new_version = struct(*snapshot.columns, *scd_columns)
        closed_version = current.withField("valid_to", col(self.updated_at))
        return (
            snapshot.join(open_versions, list(self.keys), "left")
            .filter(current.isNull() | has_changed)
            .select(inline(array(closed_version, new_version)))
            .filter(col(VERSION_ID).isNotNull())
        )

    def apply(self, history: DataFrame, snapshot: DataFrame) -> DataFrame:
        """Merge a snapshot into the history and return the full updated history."""
        return merge_upsert(history, [self.changes(history, snapshot)], [VERSION_ID])

    def replay(self, snapshots: DataFrame) -> DataFrame:
        """Build the history with a single sort, as if each snapshot had been applied in order."""
        window = Window.partitionBy(*self.keys).orderBy(self.observed_at)
        values = struct(*self.tracked)
        flagged = snapshots.withColumn(
            "_opens", is_distinct_from(values, lag(values).over(window))
        )
        versions = self.start(flagged.filter("_opens").drop("_opens"))
        return versions.withColumn("valid_to", lead("valid_from").over(window))

    def ranges(self, history: DataFrame, first_start: str) -> DataFrame:
        """Add version_number, the date range ``[effective_from, effective_to)`` and is_current.

        The first version is backdated to ``first_start``, so that facts from before the first
        snapshot also match a version.
        """
        window = Window.partitionBy(*self.keys).orderBy(
            "valid_from", self.observed_at, asc_nulls_last("valid_to"), VERSION_ID
        )
        backdated_from = when(col("version_number") == 1, col(first_start))
        return history.withColumn(
            "version_number", row_number().over(window)
        ).withColumns(
            {
                "effective_from": backdated_from.otherwise(
                    col("valid_from").cast("date")
                ),
                "effective_to": coalesce(
                    col("valid_to").cast("date"), lit(OPEN_END_DATE)
                ),
                "is_current": col("valid_to").isNull(),
            }
        )

    def _version_id(self) -> Column:
        return surrogate_key(*self.keys, self.observed_at)

    def _opening(self, version_id: Column) -> list[Column]:
        return [
            version_id.alias(VERSION_ID),
            col(self.updated_at).alias("valid_from"),
            lit(None).cast("timestamp_ntz").alias("valid_to"),
        ]
