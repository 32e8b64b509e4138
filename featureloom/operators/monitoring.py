"""Feature log monitoring: coverage, distributions, drift, outliers and freshness."""

from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featureloom.functions.hashing import hash_bucket
from featureloom.functions.times import timestamp_lit, truncate_to_day
from featureloom.operators.keyed import aggregate_structs
from featureloom.operators.lookup import look_up
from featureloom.operators.quantiles import compute_exact_quantiles
from featureloom.operators.versions import (
    SERIES_KEY,
    drop_null_keys,
    get_non_null_latest_values,
    get_latest_values,
    latest_versions,
    version,
)
from featureloom.session import get_shuffle_partitions
from featureloom.sources.workspace import materialize

QUARTILES = {"p25": Fraction(1, 4), "p50": Fraction(1, 2), "p75": Fraction(3, 4)}
OUTLIER_Z_THRESHOLD = 3.0

# Lower bound on a bin's fraction, to avoid an infinite logarithm for empty bins.
MIN_BIN_FRACTION = 1e-6

# 2**14 HLL registers give a 0.8% standard error; percentile rank error is at most 0.1%.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 1_000


def count_covered_entities(log: DataFrame) -> int:
    """Count distinct entities with at least one feature version, even if its value is null."""
    return log.select("entity_id").dropna().distinct().count()


def compute_store_statistics(log: DataFrame) -> DataFrame:
    """Return one row of coverage counts and overall value statistics for the latest versions."""
    value = F.col("feature_value")

    def count_distinct_with_value(col_name: str) -> Column:
        return F.count_distinct(F.when(value.isNotNull(), F.col(col_name)))

    return latest_versions(log).agg(
        F.count_distinct("entity_id").alias("covered_entities"),
        count_distinct_with_value("entity_id").alias("total_entities"),
        F.count(value).alias("total_features"),
        count_distinct_with_value("feature_name").alias("unique_feature_names"),
        F.avg(value).alias("avg_feature_value"),
        F.min(value).alias("min_feature_value"),
        F.max(value).alias("max_feature_value"),
        F.stddev_samp(value).alias("std_feature_value"),
    )


def build_feature_registry(definitions: DataFrame, log: DataFrame) -> DataFrame:
    """List defined or stored features with their description, sources, coverage and last update."""
    named_versions = log.filter(F.isnotnull("feature_name"))
    version_stats = (
        named_versions.groupBy("feature_name", "source")
        .agg(F.count("*").alias("versions"), F.max("feature_ts").alias("newest"))
        .groupBy("feature_name")
        .agg(
            F.expr("listagg(source, ',') WITHIN GROUP (ORDER BY source)").alias(
                "sources"
            ),
            F.sum("versions").alias("version_count"),
            F.max("newest").alias("last_updated"),
        )
    )
    coverage = named_versions.groupBy("feature_name").agg(
        F.count_distinct("entity_id").alias("entity_count")
    )
    defined = definitions.withColumn("defined", F.lit(True))
    return defined.join(
        version_stats.join(coverage, "feature_name"), "feature_name", "full"
    ).select(
        "feature_name",
        F.isnotnull("defined").alias("registered"),
        "value_type",
        "description",
        "sources",
        F.zeroifnull("entity_count").alias("entity_count"),
        F.zeroifnull("version_count").alias("version_count"),
        "last_updated",
    )


def profile_features(log: DataFrame) -> DataFrame:
    """Profile each feature's latest values: null rate, mean, stddev, range and exact quartiles."""
    values = materialize(get_latest_values(log).drop("entity_id"))
    value = F.col("feature_value")
    summary = values.groupBy("feature_name").agg(
        F.count("*").alias("entity_count"),
        F.avg(value.isNull().cast("double")).alias("null_rate"),
        F.avg(value).alias("mean_value"),
        F.stddev_samp(value).alias("std_value"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
    )
    quartiles = compute_exact_quantiles(
        values, ["feature_name"], "feature_value", QUARTILES
    )
    return summary.join(quartiles, "feature_name", "left").select(
        *summary.drop("max_value").columns, *QUARTILES, "max_value"
    )


def profile_features_by_day(log: DataFrame) -> DataFrame:
    """Compute exact row counts and sketch-based entity counts and quantiles per feature and day."""
    daily_stats = (
        log.filter(F.isnotnull("feature_name") & F.isnotnull("feature_ts"))
        .groupBy("feature_name", truncate_to_day("feature_ts").alias("feature_date"))
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(F.isnull("feature_value")).alias("null_count"),
            F.hll_sketch_estimate(
                F.hll_sketch_agg("entity_id", _HLL_LG_CONFIG_K)
            ).alias("approx_entities"),
            F.percentile_approx(
                "feature_value", [0.5, 0.95], _PERCENTILE_ACCURACY
            ).alias("quantiles"),
        )
    )
    quantiles = {"p50": F.get("quantiles", 0), "p95": F.get("quantiles", 1)}
    return daily_stats.withColumns(quantiles).drop("quantiles")


def compute_drift(log: DataFrame, baseline_time: datetime, bins: int = 10) -> DataFrame:
    """Compute each feature's population stability index (PSI) for current vs. baseline values.

    Equal-width bins span the baseline range; out-of-range values go to the first or last bin.
    """
    in_baseline = F.col("feature_ts") <= timestamp_lit(baseline_time)
    baseline_and_current = aggregate_structs(
        drop_null_keys(log),
        SERIES_KEY,
        F.max(F.when(in_baseline, version()))["feature_value"].alias("baseline"),
        F.max(version())["feature_value"].alias("current"),
    )
    values = materialize(baseline_and_current.drop("entity_id"))
    baseline_ranges = materialize(
        values.filter(F.isnotnull("baseline"))
        .groupBy("feature_name")
        .agg(F.min("baseline").alias("low"), F.max("baseline").alias("high"))
    )

    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    bin_no = (
        F.when(value <= low, 0)
        .when(value >= high, bins - 1)
        .otherwise(
            F.least(F.floor(bins * (value - low) / (high - low)), F.lit(bins - 1))
        )
    )
    bin_counts = (
        values.unpivot("feature_name", ["baseline", "current"], "period", "value")
        .filter(value.isNotNull())
        .transform(look_up, baseline_ranges, ["feature_name"])
        .groupBy("feature_name", bin_no.alias("bin_no"))
        .agg(
            *(
                F.count_if(F.col("period") == name).alias(name)
                for name in ("baseline", "current")
            )
        )
    )

    def bin_fraction(period: str) -> Column:
        total = F.sum(period).over(Window.partitionBy("feature_name"))
        return F.greatest(F.try_divide(period, total), F.lit(MIN_BIN_FRACTION))

    p, q = F.col("p"), F.col("q")
    return (
        bin_counts.withColumns(
            {"p": bin_fraction("current"), "q": bin_fraction("baseline")}
        )
        .groupBy("feature_name")
        .agg(
            F.sum("baseline").alias("baseline_count"),
            F.sum("current").alias("current_count"),
            F.sum((p - q) * F.log(p / q)).alias("psi"),
        )
        .filter(F.col("current_count") > 0)
    )


def compute_baseline_stats(values: DataFrame) -> DataFrame:
    """Compute the mean and sample stddev of each feature with at least two distinct values."""
    value = F.col("feature_value")
    stats = values.groupBy("feature_name").agg(
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("deviation"),
        (F.min(value) < F.max(value)).alias("varies"),
    )
    return stats.filter("varies").drop("varies")


def find_outliers(
    values: DataFrame,
    baseline_stats: DataFrame,
    z_threshold: float = OUTLIER_Z_THRESHOLD,
) -> DataFrame:
    """Add a ``z_score`` against the baseline and keep rows where it is beyond +/- ``z_threshold``."""
    z_score = F.try_divide(F.col("feature_value") - F.col("mean"), "deviation")
    scored = look_up(values, baseline_stats, ["feature_name"]).withColumn(
        "z_score", z_score
    )
    return scored.filter(F.abs("z_score") > z_threshold).select(
        *values.columns, "z_score"
    )


def detect_anomalies(
    log: DataFrame, z_threshold: float = OUTLIER_Z_THRESHOLD
) -> DataFrame:
    """Return the z-score outliers among each feature's latest values."""
    values = materialize(get_non_null_latest_values(log))
    return find_outliers(
        values, materialize(compute_baseline_stats(values)), z_threshold
    )


def find_missing_or_stale_features(
    customers: DataFrame, definitions: DataFrame, log: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the defined features that are ``missing`` or ``stale`` for each customer."""
    feature_ttls = definitions.select("feature_name", "ttl_hours")
    # Salted cross join: replicate the TTLs to each customer bucket, so neither side has to be small.
    num_buckets = get_shuffle_partitions(log.sparkSession)
    entities = customers.select(F.col("customer_id").alias("entity_id"))
    expected = entities.withColumn("lane", hash_bucket("entity_id", num_buckets)).join(
        feature_ttls.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        ),
        "lane",
    )
    last_updates = (
        look_up(log, feature_ttls.select("feature_name"), ["feature_name"], "left_semi")
        .groupBy(*SERIES_KEY)
        .agg(F.max("feature_ts").alias("last_feature_ts"))
    )
    last_ts = F.col("last_feature_ts")
    is_expired = last_ts < timestamp_lit(as_of) - F.make_dt_interval(hours="ttl_hours")
    status = F.when(last_ts.isNull(), "missing").when(is_expired, "stale")
    return (
        expected.join(last_updates, SERIES_KEY, "left")
        .select(*SERIES_KEY, status.alias("status"), last_ts)
        .filter(F.isnotnull("status"))
    )
