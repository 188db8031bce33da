"""The date and customer dimensions. The policy dimension is in ``policies``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    date_add,
    date_format,
    last_day,
    lit,
    month,
    quarter,
    trunc,
    when,
    year,
)

from lossbook.functions.columns import surrogate_key
from lossbook.functions.dates import date_key, iso_day_of_week, month_start, whole_years

# Age bands: the business label, labels with exclusive upper bounds, and the open-ended top band.
BUSINESS_BAND = "N/A (business)"
AGE_BAND_ENDS = {"18-29": 30, "30-44": 45, "45-59": 60}
OLDEST_BAND = "60+"
AGE_BANDS = (BUSINESS_BAND, *AGE_BAND_ENDS, OLDEST_BAND)


def dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build the date dimension, with one row per day in ``[start, end)``."""
    day = col("date_day")
    date_spine = spark.range(0, (end - start).days, numPartitions=1).select(
        date_add(lit(start), col("id").cast("int")).alias("date_day")
    )
    return date_spine.select(
        date_key(day).alias("date_key"),
        day,
        year(day).alias("calendar_year"),
        quarter(day).alias("calendar_quarter"),
        month(day).alias("calendar_month"),
        date_format(day, "MMMM").alias("month_name"),
        month_start(day).alias("month_start_date"),
        last_day(day).alias("month_end_date"),
        trunc(day, "quarter").alias("quarter_start_date"),
        iso_day_of_week(day).alias("iso_day_of_week"),
        iso_day_of_week(day).isin(6, 7).alias("is_weekend"),
        (day == last_day(day)).alias("is_month_end"),
    )


def dim_customer(customers: DataFrame, policies: DataFrame, as_of: date) -> DataFrame:
    """Build the customer dimension: latest attributes plus age, tenure and policy counts.

    Minors fall into the youngest band and individuals of unknown age into the oldest. Policy
    counts include every policy, regardless of its dates.
    """
    policy_stats = policies.groupBy("customer_id").agg(
        count("*").alias("policy_count"),
        count_distinct("product_line_code").alias("product_line_count"),
        F.min("effective_date").alias("first_policy_effective_date"),
    )
    is_business = col("customer_type") == "BUSINESS"
    full_name = concat("first_name", lit(" "), "last_name")
    age = whole_years("date_of_birth", as_of)
    age_band = when(is_business, BUSINESS_BAND)
    for label, upper_bound in AGE_BAND_ENDS.items():
        age_band = age_band.when(age < upper_bound, label)
    return (
        customers.join(policy_stats, "customer_id", "left")
        .fillna(0, ["policy_count", "product_line_count"])
        .select(
            surrogate_key("customer_id").alias("customer_sk"),
            "customer_id",
            "customer_type",
            when(is_business, col("last_name"))
            .otherwise(full_name)
            .alias("customer_name"),
            "email",
            "state_code",
            "date_of_birth",
            age.alias("age_years"),
            age_band.otherwise(OLDEST_BAND).alias("age_band"),
            "customer_since_date",
            whole_years("customer_since_date", as_of).alias("tenure_years"),
            "policy_count",
            "product_line_count",
            "first_policy_effective_date",
        )
    )
