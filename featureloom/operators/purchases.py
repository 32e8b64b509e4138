"""Purchase features from sales data. Duplicate rows and returns (signed amounts) are included."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.times import days_between
from featureloom.functions.values import flag
from featureloom.operators.keyed import (
    join_null_safe,
    newest_first,
    partition_before_expanding,
)
from featureloom.operators.lookup import look_up
from featureloom.operators.quantiles import MEDIAN_QUANTILE, compute_exact_quantiles
from featureloom.operators.timeline import Timeline, running_count, running_sum

CATEGORIES = ("Electronics", "Clothing", "Food", "Books")

# Sort order for each customer's sales, nulls last.
SALE_ORDER = ("sale_date", "sale_id", "sale_amount")

# Window sizes for the rolling "7day" and "30day" features, measured in sales, not days.
SHORT_RUN, LONG_RUN = 7, 30


def large_sales(sales: DataFrame, since: date, threshold: float) -> DataFrame:
    """Return sales on or after ``since`` with an amount strictly greater than ``threshold``."""
    filtered = sales.filter(
        (F.col("sale_date") >= since) & (F.col("sale_amount") > threshold)
    )
    return filtered.select("customer_id", "product_id", "sale_amount", "sale_date")


def enrich(
    sales: DataFrame, customers: DataFrame, products: DataFrame, since: date
) -> DataFrame:
    """Add customer segment and product name to sales, drop unmatched rows and sort newest first."""
    return (
        sales.filter(F.col("sale_date") >= since)
        .transform(
            look_up,
            customers.select("customer_id", "customer_segment"),
            ["customer_id"],
        )
        .transform(
            look_up, products.select("product_id", "product_name"), ["product_id"]
        )
        .select(
            "sale_id",
            "customer_id",
            "sale_date",
            "sale_amount",
            "customer_segment",
            "product_name",
        )
        .transform(newest_first, "sale_date")
    )


def compute_daily_totals(sales: DataFrame) -> DataFrame:
    """Compute the count, sum, mean and range of sale amounts per day, newest day first."""
    daily_totals = sales.groupBy(F.col("sale_date").alias("sale_day")).agg(
        F.count("*").alias("transaction_count"),
        F.sum("sale_amount").alias("total_sales"),
        F.avg("sale_amount").alias("avg_sale_amount"),
        F.max("sale_amount").alias("max_sale"),
        F.min("sale_amount").alias("min_sale"),
    )
    return daily_totals.orderBy(F.desc("sale_day"))


def category_aggregates(categories: Sequence[str] = CATEGORIES) -> dict[str, Column]:
    """Build the purchase count, spend and buyer flag aggregates for each category."""
    aggregates = {}
    for category in categories:
        name = category.lower()
        in_category = F.col("category") == category
        aggregates |= {
            f"{name}_purchases": F.count_if(in_category),
            f"{name}_spent": _sum_spend_where(in_category),
            f"is_{name}_buyer": flag(F.count_if(in_category) > 0),
        }
    return aggregates


def summarize_purchases(
    sales: DataFrame, as_of: datetime, names: Sequence[str]
) -> DataFrame:
    """Compute the requested purchase features for each buyer in a single aggregation."""
    as_of_date = as_of.date()
    first_date = F.min("sale_date")
    last_date = F.max("sale_date")
    aggregates = {
        "total_purchases": F.count("*"),
        "total_spent": F.sum("sale_amount"),
        "avg_purchase_amount": F.avg("sale_amount"),
        "min_purchase": F.min("sale_amount"),
        "max_purchase": F.max("sale_amount"),
        "std_purchase": F.stddev_samp("sale_amount"),
        "first_purchase_date": first_date,
        "last_purchase_date": last_date,
        "customer_lifetime_days": days_between(first_date, last_date),
        "days_since_last_purchase": days_between(last_date, F.lit(as_of_date)),
        "spent_last_30_days": _sum_spend_where(
            F.col("sale_date") >= as_of_date - timedelta(days=30)
        ),
    } | category_aggregates()
    return sales.groupBy("customer_id").agg(
        *(aggregates[name].alias(name) for name in names)
    )


def summarize_categories(
    sales: DataFrame, categories: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute each buyer's purchase count, spend and buyer flag per category."""
    aggregates = category_aggregates(categories)
    return sales.groupBy("customer_id").agg(
        *(c.alias(name) for name, c in aggregates.items())
    )


def profile_spend(sales: DataFrame, groupings: Mapping[str, str]) -> DataFrame:
    """Compute the count, range, exact median and stddev of amounts, and the date range, per group.

    ``groupings`` maps each ``group_kind`` to the column used as its ``group_key``. All groupings
    share the same scans of the sales data.
    """
    keys = ["group_kind", "group_key"]
    map_args = (
        arg for kind, key in groupings.items() for arg in (F.lit(kind), F.col(key))
    )
    exploded = sales.select(
        F.explode(F.create_map(*map_args)).alias(*keys), "sale_amount", "sale_date"
    )
    summary = exploded.groupBy(*keys).agg(
        F.count("*").alias("sale_count"),
        F.min("sale_amount").alias("min_amount"),
        F.max("sale_amount").alias("max_amount"),
        F.stddev_samp("sale_amount").alias("std_amount"),
        F.min("sale_date").alias("first_sale_date"),
        F.max("sale_date").alias("last_sale_date"),
    )
    row_count = len(groupings) * sales.count()
    medians = compute_exact_quantiles(
        exploded,
        keys,
        "sale_amount",
        {"median_amount": MEDIAN_QUANTILE},
        row_count=row_count,
    )
    return join_null_safe(summary, medians, keys).select(
        *keys,
        "sale_count",
        "min_amount",
        "max_amount",
        "median_amount",
        "std_amount",
        "first_sale_date",
        "last_sale_date",
    )


def compute_rolling_purchases(sales: DataFrame) -> DataFrame:
    """Compute, per sale, the mean of the customer's last 7 sales and sum and count of the last 30."""
    df, timeline = _plan_sale_timeline(sales)
    with_rolling = timeline.slide(
        df,
        "purchase_no",
        lambda window: {
            "avg_7day_purchase": F.avg("sale_amount").over(
                window.rowsBetween(1 - SHORT_RUN, 0)
            ),
            "sum_30day_purchase": F.sum("sale_amount").over(
                window.rowsBetween(1 - LONG_RUN, 0)
            ),
        },
        before=LONG_RUN - 1,
    )
    count = F.least("purchase_no", F.lit(LONG_RUN)).alias("count_30day_purchase")
    return _select_sale_features(
        with_rolling, "sale_amount", "avg_7day_purchase", "sum_30day_purchase", count
    )


def compute_cumulative_spend(sales: DataFrame) -> DataFrame:
    """Compute the customer's cumulative spend at each sale."""
    df, timeline = _plan_sale_timeline(sales)
    running_aggs = {
        "purchase_no": running_count(),
        "cumulative_sales": running_sum("sale_amount"),
    }
    return _select_sale_features(
        timeline.accumulate(df, running_aggs), "sale_amount", "cumulative_sales"
    )


def compute_purchase_gaps(sales: DataFrame) -> DataFrame:
    """Return each sale with the customer's previous sale date and the days elapsed since then."""
    df, timeline = _plan_sale_timeline(sales)
    with_previous = timeline.slide(
        df,
        "purchase_no",
        lambda window: {"previous_sale_date": F.lag("sale_date").over(window)},
        before=1,
    )
    gap_days = days_between("previous_sale_date", "sale_date").alias(
        "days_since_last_purchase"
    )
    return _select_sale_features(with_previous, "previous_sale_date", gap_days)


def get_latest_rolling_features(sales: DataFrame) -> DataFrame:
    """Return the rolling features at each customer's latest sale, ignoring null sale dates.

    Spark applies the rank limit in each task before the shuffle, so hot keys add little overhead.
    """
    recency_window = Window.partitionBy("customer_id").orderBy(
        *map(F.desc_nulls_first, SALE_ORDER)
    )
    recency = F.col("recency")
    return (
        sales.filter(F.isnotnull("sale_date"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(recency <= LONG_RUN)
        .groupBy("customer_id")
        .agg(
            F.avg(F.when(recency <= SHORT_RUN, F.col("sale_amount"))).alias(
                "avg_7day_purchase"
            ),
            F.sum("sale_amount").alias("sum_30day_purchase"),
            F.count("*").alias("count_30day_purchase"),
        )
    )


def attach_features(
    customers: DataFrame, features: DataFrame, zero: Sequence[str] = ()
) -> DataFrame:
    """Left join features onto customers, filling nulls with 0 in the columns listed in ``zero``."""
    return customers.join(features, "customer_id", "left").fillna(0, subset=list(zero))


def build_customer_features(
    customers: DataFrame, sales: DataFrame, as_of: datetime
) -> DataFrame:
    """Build 30 demographic, purchase, time, category and rolling features for ``customers``."""
    demographic_cols = ["customer_id", "customer_segment", "age", "gender", "city"]
    total_cols = ["total_purchases", "total_spent"]
    amount_cols = ["avg_purchase_amount", "min_purchase", "max_purchase"]
    date_cols = ["first_purchase_date", "last_purchase_date"]
    duration_cols = ["customer_lifetime_days", "days_since_last_purchase"]
    category_cols = list(category_aggregates())
    rolling_cols = ["avg_7day_purchase", "sum_30day_purchase", "count_30day_purchase"]

    summary_cols = [
        *total_cols,
        *amount_cols,
        "std_purchase",
        *date_cols,
        *duration_cols,
        *category_cols,
    ]
    medians = compute_exact_quantiles(
        sales, ["customer_id"], "sale_amount", {"median_purchase": MEDIAN_QUANTILE}
    )
    customer_features = (
        customers.select(*demographic_cols)
        .transform(
            attach_features,
            summarize_purchases(sales, as_of, summary_cols),
            total_cols + category_cols,
        )
        .transform(attach_features, medians)
        .transform(
            attach_features, get_latest_rolling_features(sales), rolling_cols[1:]
        )
    )
    distribution_cols = ["median_purchase", "std_purchase"]
    purchase_cols = (
        total_cols + amount_cols + distribution_cols + date_cols + duration_cols
    )
    return customer_features.select(
        demographic_cols + purchase_cols + category_cols + rolling_cols
    )


def compute_mean_embeddings(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Average the embeddings of purchased products per customer and dimension.

    Purchases are pre-aggregated by product, so each customer has at most one row per product.
    A customer's embeddings are then exploded and averaged in one task, without a shuffle.
    """
    embeddings = products.select("product_id", "embedding").filter(
        F.array_size("embedding") > 0
    )
    (avg_dims,) = embeddings.agg(
        F.zeroifnull(F.ceil(F.avg(F.array_size("embedding"))))
    ).first()
    purchase_counts = (
        look_up(sales, embeddings.select("product_id"), ["product_id"], "left_semi")
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id", "product_id")
        .agg(F.count("*").alias("times"))
        .transform(partition_before_expanding, "customer_id", sales.count() * avg_dims)
    )
    elements = look_up(purchase_counts, embeddings, ["product_id"]).select(
        "customer_id", "times", F.posexplode("embedding").alias("dim_no", "element")
    )
    weighted_sum = F.sum(F.col("element").cast("double") * F.col("times"))
    return (
        elements.filter(F.isnotnull("element"))
        .groupBy("customer_id", "dim_no")
        .agg(
            (weighted_sum / F.sum("times")).alias("mean_value"),
            F.sum("times").alias("value_count"),
        )
    )


def _sum_spend_where(condition: Column) -> Column:
    return F.zeroifnull(F.sum(F.when(condition, F.col("sale_amount"))))


def _plan_sale_timeline(sales: DataFrame) -> tuple[DataFrame, Timeline]:
    df = sales.select("customer_id", *SALE_ORDER)
    return df, Timeline.plan(df, ["customer_id"], SALE_ORDER, nulls_last=True)


def _select_sale_features(sales: DataFrame, *features: Column | str) -> DataFrame:
    return sales.select("customer_id", "purchase_no", "sale_id", "sale_date", *features)
