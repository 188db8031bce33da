"""Dense report grids. Facts are aggregated first and then joined to the grid."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    from_json,
    inline,
    lit,
    struct,
    when,
)

from lossbook.functions.columns import ColumnOrName, as_column
from lossbook.functions.dates import month_starts


class Band(NamedTuple):
    """A labelled integer range, inclusive at both ends."""

    label: str
    low: int
    high: int


def band_number(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the 1-based index of the band containing the value, or null if there is none."""
    return coalesce(
        *(
            when(as_column(value).between(band.low, band.high), index)
            for index, band in enumerate(bands, start=1)
        )
    )


def band_grid(
    df: DataFrame, bands: Sequence[Band], number_col: str, label_col: str
) -> DataFrame:
    """Repeat each row for every band, adding the band's 1-based index and label."""
    band_structs = (
        struct(lit(index).alias(number_col), lit(band.label).alias(label_col))
        for index, band in enumerate(bands, start=1)
    )
    return df.select("*", inline(array(*band_structs)))


def month_grid(df: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Repeat each row for every ``calendar_month`` in the date range, including both end months."""
    return df.withColumn("calendar_month", explode(month_starts(start_date, end_date)))


def zero_fill_grid(
    grid: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    keep_null: Sequence[str] = (),
) -> DataFrame:
    """Left join totals to the grid, filling null measures with 0. Unmatched totals are dropped."""
    measures = [name for name in totals.columns if name not in {*keys, *keep_null}]
    return grid.join(totals, list(keys), "left").fillna(0, measures)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side records without running Python on the executors."""
    records_array = from_json(
        lit(json.dumps(list(records))), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(records_array))
