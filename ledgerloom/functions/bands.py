"""Income, frequency and time-of-day bands, and label normalization for reports."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Inclusive lower bounds on annual income for the Medium and High bands.
MEDIUM_INCOME = 20_000
HIGH_INCOME = 70_000
UNKNOWN_INCOME = "Unknown"

# Exclusive lower bounds on a customer's transaction count for the Medium and High bands.
MEDIUM_FREQUENCY = 50
HIGH_FREQUENCY = 100

# Inclusive UTC hour range of each time-of-day band.
TIME_BANDS = {"early_morning": (0, 8), "business": (9, 17), "evening": (18, 23)}

_INCOME_BAND_SQL = f"""
    CASE WHEN income >= {HIGH_INCOME} THEN 'High'
         WHEN income >= {MEDIUM_INCOME} THEN 'Medium'
         WHEN income IS NOT NULL THEN 'Low'
         ELSE '{UNKNOWN_INCOME}' END
"""


def income_band() -> Column:
    """Classify the `income` column as High, Medium or Low, or Unknown if it is null."""
    return F.expr(_INCOME_BAND_SQL)


def register_income_category(spark: SparkSession) -> None:
    """Make the income band available to SQL as `income_category(income)`. Spark inlines it; no Python runs."""
    signature = "income_category(income DECIMAL(38, 6)) RETURNS STRING"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {_INCOME_BAND_SQL}"
    )


def frequency_band(count: Column) -> Column:
    """Classify a transaction count as Low, Medium or High."""
    return (
        F.when(count <= MEDIUM_FREQUENCY, "Low")
        .when(count <= HIGH_FREQUENCY, "Medium")
        .otherwise("High")
    )


def in_time_band(hour: Column, band: str) -> Column:
    """Return whether `hour` falls in the given time-of-day band."""
    return hour.between(*TIME_BANDS[band])


def time_band(hour: Column) -> Column:
    """Return the name of the time-of-day band that contains `hour`."""
    return F.coalesce(*(F.when(in_time_band(hour, band), band) for band in TIME_BANDS))


def normalize_label(label: Column | str) -> Column:
    """Trim and lowercase a label, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(label)), F.lit(""))
