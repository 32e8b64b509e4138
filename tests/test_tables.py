"""Tests for table storage, catalog registration and the shared scratch directory."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from featureloom import Location
from featureloom.schemas import INT, STRING, TIME, TRANSACTIONS, schema_of
from featureloom.session import SharedDefaults, run_concurrently, session_settings
from featureloom.sources.catalog import Namespace
from featureloom.sources.datasets import (
    SchemaMismatchError,
    check_schema,
    collect_bounded,
)
from featureloom.sources.tables import (
    KeyedTable,
    SeedMismatchError,
    Table,
    content_batch_name,
)
from featureloom.sources.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import (
    assert_same_rows,
    at,
    make_df,
    physical_plan,
    collect_write_stage_metrics,
)

COUNTS_SCHEMA = schema_of(key=STRING, n=INT)


def add_counts(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def inject_failure(rows):
    return rows.withColumn(
        "n", F.when(F.col("n") < 2, 1).otherwise(F.raise_error("planted fault"))
    )


def make_multi_month_df(spark, num_months: int):
    time_expr = (
        f"TIMESTAMP_NTZ '2020-01-15' + make_ym_interval(0, int(id % {num_months}))"
    )
    return spark.range(0, 1000, 1, 2).selectExpr(
        f"if(id = 0, NULL, {time_expr}) AS time"
    )


def test_named_batch_append_is_idempotent(spark, folder):
    table = Table(folder, COUNTS_SCHEMA)
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("a", 1)])
    first = table.append(df, "monday")
    second = table.append(df, "monday")
    assert (first.appended, second.appended) == (2, 0)
    assert_same_rows(second.rows, df)
    assert table.append(df).appended == 2
    assert table.read().count() == 4


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_leaves_table_unchanged(spark, folder, write):
    table = Table(folder, COUNTS_SCHEMA)
    df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 2)])
    table.append(df)
    with pytest.raises(Exception, match="planted fault"):
        write(table, inject_failure(table.read().repartition(2)))
    assert_same_rows(table.read(), df)


def test_replace_retains_previous_version_for_existing_readers(spark, folder):
    table = Table(folder, COUNTS_SCHEMA)
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("n", F.col("n") + 1))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(snapshot_df, [("a", 1)])
    assert [Path(path).name for path in table.superseded_paths()] == [
        "version-000000001"
    ]


def test_retention_deletes_only_versions_from_current_run(spark, folder):
    existing_file = Path(folder.path, "version-000000001", "notes.txt")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("from an earlier run")
    table = Table(folder, COUNTS_SCHEMA, keep_replaced=1)
    for value in range(3):
        table.replace(make_df(spark, COUNTS_SCHEMA, [("a", value)]))
    assert folder.names() == [f"version-00000000{version}" for version in (1, 3, 4)]
    assert existing_file.exists()


def test_seed_loads_once_into_non_empty_table_and_rejects_mismatch(spark, folder):
    table = Table(folder, COUNTS_SCHEMA)
    seed_df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 2)])
    table.append(make_df(spark, COUNTS_SCHEMA, [("c", 3)]))
    table.seed(seed_df)
    table.seed(seed_df.repartition(2))
    with pytest.raises(SeedMismatchError):
        table.seed(seed_df.union(seed_df))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), ("c", 3)])


def test_empty_append_leaves_no_batch_directory(spark, folder):
    commit = Table(folder, COUNTS_SCHEMA).append(make_df(spark, COUNTS_SCHEMA, []))
    assert (
        commit.appended,
        commit.rows.collect(),
        folder.current_version().names(),
    ) == (0, [], [])


def test_time_range_read_prunes_partitions_and_has_inclusive_bounds(spark, folder):
    timestamps = [
        at("2025-08-31"),
        at("2025-09-15"),
        at("2025-10-01"),
        at("2025-10-02"),
        None,
    ]
    table = Table(folder, schema_of(time=TIME), "time")
    table.append(make_df(spark, table.schema, zip(timestamps)))
    filtered_df = table.read(since=timestamps[1], until=timestamps[2])
    assert_same_rows(filtered_df, zip(timestamps[1:3]))
    assert (
        ">= 2025-09-01"
        in physical_plan(filtered_df).split("PartitionFilters")[1].splitlines()[0]
    )
    assert_same_rows(table.read(), zip(timestamps))


def test_partitioned_write_avoids_sort(spark, folder):
    table = Table(folder, schema_of(time=TIME), "time")
    df = make_multi_month_df(spark, 12)
    original_conf = spark.conf.getAll
    for write in (lambda: table.append(df), lambda: table.replace(table.scan())):
        (stage,) = collect_write_stage_metrics(spark, write)
        assert (stage.outputRecords(), stage.peakExecutionMemory()) == (1000, 0)
    assert_same_rows(table.read(), df)
    assert spark.conf.getAll == original_conf


def test_write_handles_more_partitions_than_concurrent_writers(spark, folder):
    table = Table(folder, schema_of(time=TIME), "time")
    df = make_multi_month_df(spark, 40)
    table.append(df, "years")
    assert len(table.batch_folder("years").names("month=")) == 41
    assert_same_rows(table.read(), df)


def test_shared_defaults_apply_until_last_context_exits(spark):
    defaults = SharedDefaults({"example.unset": "default", "example.chosen": "default"})

    def get_conf_values() -> list:
        return [
            spark.conf.get(key, None) for key in ("example.unset", "example.chosen")
        ]

    with session_settings(spark, {"example.chosen": "own"}):
        with ExitStack() as stack:
            with defaults.held(spark):
                stack.enter_context(defaults.held(spark))
            assert get_conf_values() == ["default", "own"]
        assert get_conf_values() == [None, "own"]


def test_append_rejects_path_traversal_in_batch_name(spark, folder):
    with pytest.raises(ValueError, match="batch name"):
        Table(folder, COUNTS_SCHEMA).append(
            make_df(spark, COUNTS_SCHEMA, []), "../elsewhere"
        )


def test_content_batch_name_ignores_row_order_but_not_duplicates_or_null_position(
    spark,
):
    def hash_rows(*rows):
        return content_batch_name(make_df(spark, "a string, b string", rows))

    assert hash_rows(("x", "y"), ("z", None)) == hash_rows(("z", None), ("x", "y"))
    assert (
        len(
            {
                hash_rows(("x", None)),
                hash_rows((None, "x")),
                hash_rows(("x", None), ("x", None)),
                hash_rows(),
            }
        )
        == 4
    )


def test_upserts_are_idempotent_across_compaction(spark, folder):
    table = KeyedTable(folder, COUNTS_SCHEMA, ["key"], add_counts, compact_after=2)
    for batch_id in range(1, 6):
        batch_df = make_df(
            spark,
            COUNTS_SCHEMA,
            [("all", 1), ("all", 1), (f"only {batch_id}", batch_id)],
        )
        table.upsert(batch_df, f"batch-{batch_id}")
        assert not table.upsert(batch_df, f"batch-{batch_id}").written
        expected = [
            ("all", 2 * batch_id),
            *((f"only {n}", n) for n in range(1, batch_id + 1)),
        ]
        assert_same_rows(table.read(), expected)
    assert table.storage.batches() == ["base", "batch-5"]
    assert len(table.storage.superseded_paths()) == 1


def test_large_base_is_compacted_only_when_updates_reach_size_threshold(spark, folder):
    table = KeyedTable(folder, COUNTS_SCHEMA, ["key"], add_counts, compact_after=1)
    base_df = (
        spark.range(20_000)
        .select(F.md5(F.col("id").cast("string")), F.lit(1))
        .toDF("key", "n")
    )
    table.seed(base_df)
    for updates_df in (base_df.limit(1), base_df.limit(1), base_df):
        table.upsert(updates_df)
    assert len(table.storage.batches()) == 4
    table.upsert(base_df.limit(1))
    table.seed(base_df)
    assert len(table.storage.batches()) == 2
    assert table.read().agg(F.sum("n")).first()[0] == 40_003


def test_append_registers_only_new_partitions(spark, folder):
    namespace = Namespace(folder)
    table = Table(folder / "times", schema_of(time=TIME), "time", namespace.register)
    table.clear()
    rows = [(at("2025-08-31"),), (at("2025-09-01"),), (None,)]
    with patch.object(
        type(spark.catalog), "recoverPartitions", side_effect=AssertionError
    ):
        for append_count in (1, 2):
            table.append(make_df(spark, table.schema, rows))
            assert_same_rows(
                spark.table(namespace.qualify("times")).select("time"),
                append_count * rows,
            )


def test_catalog_reflects_appends_and_replacements(spark, tmp_path):
    location = Location(spark, str(tmp_path / "it's a store"))
    namespace = Namespace(location)
    namespace.create()
    table = Table(location / "counts", COUNTS_SCHEMA, on_change=namespace.register)
    table.append(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    namespace.define_view(
        "total", f"SELECT sum(n) AS n FROM {namespace.qualify('counts')}"
    )
    table.append(make_df(spark, COUNTS_SCHEMA, [("b", 2)]))
    assert_same_rows(spark.table(namespace.qualify("total")), [(3,)])
    table.replace(make_df(spark, COUNTS_SCHEMA, [("c", 9)]))
    assert_same_rows(spark.table(namespace.qualify("total")), [(9,)])


def test_catalog_does_not_overwrite_unowned_table(spark, folder):
    namespace = Namespace(folder / "theirs")
    namespace.create()
    make_df(spark, COUNTS_SCHEMA, [("kept", 1)]).write.saveAsTable(
        namespace.qualify("counts")
    )
    with pytest.raises(ValueError, match="does not belong"):
        Table(folder / "counts", COUNTS_SCHEMA, on_change=namespace.register).clear()
    assert_same_rows(spark.table(namespace.qualify("counts")), [("kept", 1)])


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(rows) -> Path:
        return Path(urlparse(rows.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope():
        (scoped_file,) = run_concurrently(
            spark, lambda: get_first_input_file(materialize(spark.range(1)))
        )
        assert (
            scoped_file.is_relative_to(urlparse(get_shared_folder(spark).uri).path)
            and scoped_file.exists()
        )
    assert unscoped_file.exists() and not scoped_file.exists()


def test_shared_folder_must_be_configured_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_check_schema_reports_all_mismatches(spark):
    df = (
        make_df(spark, TRANSACTIONS, [])
        .drop("channel")
        .withColumn("amount", F.lit("12"))
    )
    with pytest.raises(
        SchemaMismatchError, match="amount should be double.*channel .* missing"
    ):
        check_schema(df, TRANSACTIONS)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")
