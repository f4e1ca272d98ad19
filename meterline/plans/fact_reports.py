"""Reports over the trip fact and the monthly files it is built from.

Every report aggregates before it shuffles, so a busy zone, vendor or month
is combined in the tasks that read it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.functions.columns import file_month, month_start, vendor_name
from meterline.operators.relational import union_by_name
from meterline.plans.warehouse import trip_id

def _day() -> Column:
    return F.make_dt_interval(days=F.lit(1))


def column_profile(rows: DataFrame, file: str = "filename") -> DataFrame:
    """Rows, nulls and exact distinct values of every column in every file.

    Columns become rows of text, so one shuffle counts the values of all
    columns at once. NaN is one value, and so are 0.0 and -0.0.
    """
    columns = [f for f in rows.schema.fields if f.name != file]
    # Adding zero makes -0.0 equal 0.0; their texts differ.
    texts = [(F.col(f.name) + 0.0 if f.dataType.typeName() in ("float", "double") else F.col(f.name))
             .cast("string").alias(f.name) for f in columns]
    values = rows.select(file, *texts).unpivot(file, [f.name for f in columns], "column_name", "value")
    return (values.groupBy(file, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(file, "column_name")
            .agg(F.sum("n").alias("row_count"),
                 F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
                 F.count("value").alias("distinct_count")))


def late_arrivals(rows: DataFrame, pickup: str) -> DataFrame:
    """Per monthly file, its rows and how many were picked up in another month (NULL if its name has no month)."""
    month = file_month()
    other = F.date_format(pickup, "yyyy-MM") != month
    counts = rows.groupBy("filename").agg(F.count(F.lit(1)).alias("row_count"), F.count_if(other).alias("other"))
    found = F.when(month != "", F.col("other"))
    return counts.select("filename", "row_count", found.alias("other_month_rows"),
                         (found / F.col("row_count")).alias("other_month_share"))


def vendor_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue per vendor name and pickup month; vendors without a name are one group."""
    return (fact.groupBy(vendor_name("vendor_id").alias("vendor_name"), month_start("pickup_datetime").alias("revenue_month"))
            .agg(F.sum("total_amount").cast("double").alias("revenue")))


def year_on_year(monthly: DataFrame) -> DataFrame:
    """Monthly revenue beside that of the same zone and service exactly twelve months before.

    The window looks back over month numbers, so months without trips in
    between change nothing.
    """
    number = F.year("revenue_month") * 12 + F.month("revenue_month")
    year_before = Window.partitionBy("pickup_zone", "service_type").orderBy(number).rangeBetween(-12, -12)
    earlier = F.when(F.col("revenue_month").isNotNull(), F.max("revenue_monthly_total_amount").over(year_before))
    return (monthly.select("pickup_zone", "revenue_month", "service_type",
                           F.col("revenue_monthly_total_amount").alias("revenue"), earlier.alias("revenue_year_earlier"))
            .withColumn("revenue_ratio", F.when(F.col("revenue_year_earlier") > 0,
                                                F.col("revenue") / F.col("revenue_year_earlier"))))


def broken_rules() -> Column:
    """Names of the rules a trip breaks, joined by commas; empty for a trip that can be right."""
    def unknown(end: str) -> Column:
        return (F.col(f"{end}_location_id").isNotNull() & F.col(f"{end}_zone").isNull() & F.col(f"{end}_borough").isNull())

    rules = {"no_pickup_time": F.col("pickup_datetime").isNull(),
             "dropoff_before_pickup": F.col("dropoff_datetime") < F.col("pickup_datetime"),
             "negative_fare": F.col("fare_amount") < 0,
             "unknown_zone": unknown("pickup") | unknown("dropoff")}
    return F.concat_ws(",", *[F.when(broken, F.lit(name)) for name, broken in rules.items()])


def count_reconciliation(raw: Mapping[str, tuple[DataFrame, str]], staged: DataFrame, fact: DataFrame) -> DataFrame:
    """What became of each delivered row, per service and pickup month.

    ``raw`` holds the delivered rows and their pickup column by service. Kept,
    repeated and vendorless rows are each counted for themselves, so rows lost
    in any other way show up as a difference.
    """
    def counts(rows: DataFrame, service: Column | str, month: Column, **sums: Column) -> DataFrame:
        return rows.groupBy(service, month.alias("pickup_month")).agg(*[c.alias(name) for name, c in sums.items()])

    parts = [counts(rows, F.lit(service).alias("service_type"), month_start(pickup),
                    raw_rows=F.count(F.lit(1)), no_vendor_rows=F.count_if(F.col("VendorID").isNull()))
             for service, (rows, pickup) in raw.items()]
    month = month_start("pickup_datetime")
    trips = staged.groupBy("service_type", month.alias("month"), trip_id().alias("id")).agg(F.count(F.lit(1)).alias("n"))
    parts += [counts(trips, "service_type", F.col("month"), repeated_rows=F.sum(F.col("n") - 1)),
              counts(fact, "service_type", month, fact_rows=F.count(F.lit(1)))]
    names = ["raw_rows", "no_vendor_rows", "repeated_rows", "fact_rows"]
    return (union_by_name(parts).groupBy("service_type", "pickup_month")
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in names]))


def restatements(first: DataFrame, final: DataFrame) -> DataFrame:
    """Trips and revenue per service and month as first published and as they are now."""
    def totals(fact: DataFrame, name: str) -> DataFrame:
        return (fact.groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
                .agg(F.count(F.lit(1)).alias(f"{name}_trips"), F.sum("total_amount").cast("double").alias(f"{name}_revenue")))

    both = union_by_name([totals(first, "first"), totals(final, "final")])
    names = ["first_trips", "final_trips", "first_revenue", "final_revenue"]
    return (both.groupBy("service_type", "revenue_month").agg(*[F.max(name).alias(name) for name in names])
            .withColumn("first_trips", F.coalesce("first_trips", F.lit(0))))


def plausible_trips(fact: DataFrame) -> DataFrame:
    """Trips with both times and a dropoff after the pickup, by a day at most; others are clock errors."""
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    return fact.filter((end > start) & (end <= start + _day()))


def route_travel_times(fact: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of trip minutes per pickup zone, dropoff zone and hour of day.

    A trip lasts at most a day, so each group keeps at most 1,441 different
    values with their counts, however many trips it has.
    """
    minutes = "trip_duration_minutes"
    return (plausible_trips(fact)
            .groupBy("pickup_location_id", "dropoff_location_id", F.hour("pickup_datetime").alias("pickup_hour"))
            .agg(F.count(F.lit(1)).alias("trips"), F.percentile(minutes, 0.5).alias("median_minutes"),
                 F.percentile(minutes, 0.9).alias("p90_minutes")))


def peak_trips(fact: DataFrame) -> DataFrame:
    """The most trips under way at once per pickup borough and day, and the first moment of that peak.

    A trip counts on each day it touches. Starts and ends at one moment are
    added up first, so a day of a borough is as long as its moments, not its trips.
    """
    start, end = F.col("pickup_datetime"), F.col("dropoff_datetime")
    days = F.sequence(F.to_date(start), F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")))
    parts = plausible_trips(fact).select(F.col("pickup_borough").alias("borough"), start, end, F.explode(days).alias("day"))
    midnight = F.col("day").cast("timestamp_ntz")
    changes = F.array(F.struct(F.greatest(start, midnight).alias("at"), F.lit(1).alias("change")),
                      F.struct(F.least(end, midnight + _day()).alias("at"), F.lit(-1).alias("change")))
    moments = parts.select("borough", "day", F.inline(changes)).groupBy("borough", "day", "at").agg(F.sum("change").alias("change"))
    so_far = Window.partitionBy("borough", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    under_way = moments.withColumn("trips", F.sum("change").over(so_far))
    first = F.struct("trips", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("before"))
    return (under_way.groupBy("borough", "day").agg(F.max(first).alias("peak"))
            .select("borough", "day", F.col("peak.trips").alias("peak_trips"),
                    F.timestamp_micros(-F.col("peak.before")).cast("timestamp_ntz").alias("peak_start")))
