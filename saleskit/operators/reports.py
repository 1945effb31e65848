"""Reports over cleaned rows: distributions, revenue and the analytics view.

Every report is a hash aggregation with partial (map-side) aggregation, so
a hot group such as the walk-in customer or one large category is reduced
to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from saleskit.functions.columns import round_money, utc_day

VIEW_NAME = "vw_sales_analytics"

# Net revenue per category over the analytics view; returns carry positive
# totals after cleaning and so add to it.
REVENUE_BY_CATEGORY_SQL = """
SELECT category, SUM(total_amount) AS net_revenue
FROM {view}
GROUP BY category
"""

# Net revenue per calendar month of purchase over the analytics view.
MONTHLY_REVENUE_SQL = """
SELECT CAST(date_trunc('MONTH', purchase_date) AS DATE) AS month_start,
       SUM(total_amount) AS net_revenue
FROM {view}
GROUP BY 1
"""


def register_view(cleaned: DataFrame, name: str = VIEW_NAME) -> str:
    """Expose the cleaned rows to SQL under ``name``; returns the name."""
    cleaned.createOrReplaceTempView(name)
    return name


def category_summary(cleaned: DataFrame) -> DataFrame:
    """Rows per category and the mean of known prices, to 2 places.

    The mean is the exact decimal sum over the count, rounded once.
    """
    mean = F.try_divide(F.sum("price"), F.count("price").cast(T.DecimalType(20, 0)))
    return cleaned.groupBy("category").agg(
        F.count(F.lit(1)).alias("cnt"), round_money(mean, 12).alias("avg_price")
    )


def distribution(cleaned: DataFrame, column: str) -> DataFrame:
    """Rows per distinct value of ``column``."""
    return cleaned.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"))


def month_start(column: str = "purchase_date") -> F.Column:
    return F.trunc(F.col(column), "month")


def revenue_by_category(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy("category").agg(F.sum("total_amount").alias("net_revenue"))


def monthly_revenue(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(month_start().alias("month_start")).agg(
        F.sum("total_amount").alias("net_revenue")
    )


def monthly_revenue_by_category(cleaned: DataFrame) -> DataFrame:
    return cleaned.groupBy(month_start().alias("month_start"), "category").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("total_amount").alias("net_revenue")
    )


def revenue_by(cleaned: DataFrame, column: str) -> DataFrame:
    """Rows and net revenue per value of ``column``."""
    return cleaned.groupBy(column).agg(F.count(F.lit(1)).alias("cnt"), F.sum("total_amount").alias("net_revenue"))


def product_returns(cleaned: DataFrame, returned: Column) -> DataFrame:
    """Units and money sold and returned per product; ``returned`` tells the returns among the rows.

    Cleaning makes returns positive, so the other revenue reports add them;
    here they are subtracted.
    """
    total = lambda column, rows, kind: F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0)).cast(kind)
    sums = {
        "sold_units": total("quantity", ~returned, "long"),
        "returned_units": total("quantity", returned, "long"),
        "sold_amount": total("total_amount", ~returned, "decimal(22,2)"),
        "returned_amount": total("total_amount", returned, "decimal(22,2)"),
    }
    found = cleaned.groupBy("product_id").agg(*[measure.alias(name) for name, measure in sums.items()])
    return found.withColumn("net_amount", (F.col("sold_amount") - F.col("returned_amount")).cast("decimal(22,2)"))


def revenue_restatement(cleaned: DataFrame, loaded_at: Column) -> DataFrame:
    """Revenue that each load month added to each purchase month, and the month's revenue up to then."""
    added = cleaned.groupBy(month_start().alias("month_start"), F.trunc(utc_day(loaded_at), "month").alias("load_month")).agg(F.sum("total_amount").alias("added_revenue"))
    to_date = F.sum("added_revenue").over(Window.partitionBy("month_start").orderBy("load_month"))
    return added.withColumn("revenue_to_date", to_date.cast("decimal(22,2)"))


def in_order(report: DataFrame, by_measure: bool) -> DataFrame:
    """A report sorted by its second column, highest first, or by its first; NULL ranks below every value."""
    label, measure = report.columns[:2]
    by_label = F.col(label).asc_nulls_first()
    return report.orderBy(*([F.col(measure).desc_nulls_last()] if by_measure else []), by_label)


def positions(stored: DataFrame, name: str) -> DataFrame:
    """(report, position, label, measure): the first two columns of a report stored in order, with each row's place.

    A sorted report is stored range by range, so a row's place is its index
    in its file after all rows of the files before. Only the files are counted
    and nothing is sorted again.
    """
    label, measure = stored.columns[:2]
    rows = stored.select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("i"), F.col(label).alias("label"), F.col(measure).alias("measure")
    )
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("file").count().select("file", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return rows.join(files, "file").select(
        F.lit(name).alias("report"),
        (F.col("before") + F.col("i") + 1).alias("position"),
        F.col("label").cast("string").alias("label"),
        F.col("measure").cast("decimal(22,2)").alias("measure"),
    )


def revenue_sql(spark: SparkSession, query: str, view: str = VIEW_NAME) -> DataFrame:
    """Run one of the analysts' revenue queries over the registered view."""
    return spark.sql(query.format(view=view))
