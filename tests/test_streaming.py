"""Tests that streaming output is consistent across micro-batch boundaries, replays and restarts."""

from datetime import timedelta
from shutil import copytree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from featureloom import FeatureStore
from featureloom.plans import streams
from featureloom.schemas import DATASETS, DELIVERIES, FEATURE_LOG
from featureloom.streaming.online import OnlineTable
from featureloom.streaming.refresh import start_refresh_stream
from featureloom.streaming.runner import read_parquet_stream, start_stream
from featureloom.streaming.windows import WatermarkedWindowTable, WindowTable
from tests.stated_jobs import REFERENCE_SQL_BY_JOB
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_log_row,
    stop_before_write,
    write_parquet,
)

DAY = timedelta(days=1)


def make_delivery_row(
    transaction_id, event_time: str, amount: float, received_at: str, customer="a"
) -> tuple:
    return (
        transaction_id,
        customer,
        at(event_time),
        amount,
        None,
        None,
        at(received_at),
    )


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (streams.stream_refresh_features, "transaction_batches"),
        (streams.stream_daily_features, "transaction_batches"),
        (streams.stream_sliding_features, "customer_transactions"),
        (streams.stream_online_store, "feature_store"),
        (streams.stream_feature_alerts, "feature_store"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_incremental_runs_match_reference_sql(
    spark, awkward_dir, tmp_path, job, dataset
):
    name = f"{dataset}.parquet"
    data_dir = tmp_path / "data"
    copytree(awkward_dir, data_dir, ignore=lambda *_: [name])
    rows = [
        tuple(row.values()) for row in pq.read_table(awkward_dir / name).to_pylist()
    ]
    if dataset == "transaction_batches":
        batches = [
            [row for row in rows if row[-1] == ts]
            for ts in sorted({r[-1] for r in rows})
        ]
    elif dataset == "feature_store":
        baseline = [row for row in rows if row[5] and row[5] <= at("2025-10-01")]
        batches = [baseline + rows[::3], rows[::2], rows[1::2]]
    else:
        batches = [rows[offset::3] for offset in range(3)]

    for index, batch_rows in enumerate(batches):
        write_parquet(
            data_dir / name / f"{index}.parquet", DATASETS[dataset], batch_rows
        )
        result_df = job(spark, str(data_dir), output=str(tmp_path / "output"))
    assert_matches_sql(result_df, REFERENCE_SQL_BY_JOB[job], awkward_dir)


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_refresh_stream_recovers_from_partially_written_delivery(
    spark, tmp_path, folder, writes
):
    rows = [
        make_delivery_row("t1", "2025-09-28", 10.0, "2025-10-28"),
        make_delivery_row("t1", "2025-09-28", 99.0, "2025-10-28"),
        make_delivery_row("t1", "2025-09-01", 1.0, "2025-10-29"),
        make_delivery_row("t2", "2025-10-28", 200.0, "2025-10-29"),
        make_delivery_row(None, "2025-10-28", 5.0, "2025-10-29"),
    ]
    write_parquet(tmp_path / "inbox" / "backlog.parquet", DELIVERIES, rows)
    store = FeatureStore(spark, folder.path)
    store.create()
    deliveries_df = read_parquet_stream(spark, str(tmp_path / "inbox"), DELIVERIES)
    with stop_before_write(writes), pytest.raises(StreamingQueryException):
        start_refresh_stream(deliveries_df, store).awaitTermination()
    store.rebuild_cleaned()
    start_refresh_stream(deliveries_df, store).awaitTermination()

    for table in (store.transactions, store.cleaned):
        assert_same_rows(table.read().select("amount"), [(10.0,), (200.0,)])
    means_df = store.log.read().filter("feature_name = 'avg_tx_amount_30d'")
    expected = [(at("2025-10-28"), 10.0), (at("2025-10-29"), 200.0)]
    assert_same_rows(means_df.select("feature_ts", "feature_value"), expected)


def test_recreated_store_reprocesses_all_deliveries(spark, tmp_path, folder):
    rows = [make_delivery_row("t1", "2025-10-28", 10.0, "2025-10-28")]
    write_parquet(tmp_path / "inbox" / "0.parquet", DELIVERIES, rows)
    store = FeatureStore(spark, folder.path)
    input_dir = str(tmp_path / "inbox")
    for _ in range(2):
        store.drop()
        store.create()
        start_refresh_stream(
            read_parquet_stream(spark, input_dir, DELIVERIES), store
        ).awaitTermination()
        assert store.attach().scan("customer_transactions").count() == 1


def test_batch_replay_is_idempotent_after_crash_before_checkpoint_commit(
    spark, tmp_path, folder
):
    rows = [
        make_delivery_row("on time", "2025-10-26", 100.0, "2025-10-28"),
        make_delivery_row("late", "2025-10-25 23:59:59.999999", 1.0, "2025-10-28"),
    ]
    write_parquet(tmp_path / "inbox" / "0.parquet", DELIVERIES, rows)
    deliveries_df = read_parquet_stream(spark, str(tmp_path / "inbox"), DELIVERIES)
    table = WindowTable(folder, days=1, allowed_lateness=2 * DAY)

    def write_then_fail(batch_df, batch_name):
        table.add(batch_df, batch_name)
        raise RuntimeError("planted fault")

    with pytest.raises(StreamingQueryException):
        start_stream(
            deliveries_df, write_then_fail, folder / "_checkpoint"
        ).awaitTermination()
    table.follow(deliveries_df).awaitTermination()
    assert_same_rows(
        table.read(), [("a", at("2025-10-26"), at("2025-10-27"), 100.0, 1, 1)]
    )
    assert_same_rows(table.late.read(), rows[1:])


def test_backlog_is_processed_in_size_limited_batches(spark, awkward_dir, folder):
    table = OnlineTable(folder)
    input_dir = str(awkward_dir / "feature_store.parquet")
    table.follow(
        read_parquet_stream(spark, input_dir, FEATURE_LOG, batch_bytes=1)
    ).awaitTermination()
    assert len(table.table.storage.batches()) == 2
    assert_matches_sql(
        table.read(), REFERENCE_SQL_BY_JOB[streams.stream_online_store], awkward_dir
    )


def test_watermarked_job_ingests_new_files_and_quarantines_invalid_rows(
    spark, tmp_path, folder
):
    def ingest(*rows):
        write_parquet(
            tmp_path / "transaction_batches.parquet" / rows[0][0], DELIVERIES, rows
        )
        return streams.stream_watermarked_features(
            spark, str(tmp_path), output=folder.path
        )

    far_future_row = make_delivery_row("t3", "2030-01-01", 1.0, "2025-10-05")
    null_customer_row = make_delivery_row(
        "t4", "2025-10-04", 1.0, "2025-10-05", customer=None
    )
    near_future_row = make_delivery_row(
        "t2", "2025-10-05 00:00:01", 200.0, "2025-10-05"
    )
    closed_windows = [("a", at("2025-10-01"), at("2025-10-02"), 10.0, 1, 0)]
    first_row = make_delivery_row("t1", "2025-10-01", 10.0, "2025-10-05")
    assert_same_rows(
        ingest(first_row, near_future_row, far_future_row, null_customer_row),
        closed_windows,
    )
    closed_windows.append(("a", at("2025-10-05"), at("2025-10-06"), 200.0, 1, 1))
    assert_same_rows(
        ingest(make_delivery_row("t5", "2025-10-09", 5.0, "2025-10-09")), closed_windows
    )
    quarantined_df = WatermarkedWindowTable(folder / "closing_windows", DAY).set_aside()
    assert_same_rows(
        quarantined_df,
        [(*far_future_row, "wrong_clock"), (*null_customer_row, "no_customer")],
    )


def test_online_table_is_readable_while_stream_is_active(spark, tmp_path, folder):
    updates = [
        (2.0, "2025-10-02", 2.0),
        (1.0, "2025-10-01", 2.0),
        (None, "2025-10-03", None),
    ]
    input_dir = tmp_path / "inbox"
    table = OnlineTable(folder)
    input_dir.mkdir()
    query = table.follow(
        read_parquet_stream(spark, str(input_dir), FEATURE_LOG), "100 milliseconds"
    )
    try:
        for value, day, expected in updates:
            write_parquet(
                tmp_path / day, FEATURE_LOG, [make_log_row("a", "visits", value, day)]
            )
            (input_dir / f"{day}.parquet").hardlink_to(tmp_path / day)
            batch_count = len(table.table.storage.batches())
            while len(table.table.storage.batches()) == batch_count:
                query.processAllAvailable()
            assert_same_rows(table.read().select("feature_value"), [(expected,)])
    finally:
        query.stop()


def test_watermark_emits_each_window_once_and_evicts_state(spark, tmp_path, folder):
    input_dir = tmp_path / "inbox"

    def ingest(*rows):
        write_parquet(input_dir / f"{rows[0][0]}.parquet", DELIVERIES, rows)
        table = WatermarkedWindowTable(folder, DAY, lateness=DAY)
        query = table.follow(read_parquet_stream(spark, str(input_dir), DELIVERIES))
        query.awaitTermination()
        return table.read().collect(), query.lastProgress.stateOperators[0].numRowsTotal

    first_window = ("a", at("2025-03-09"), at("2025-03-10"), 75.0, 2, 1)
    assert ingest(
        make_delivery_row("t1", "2025-03-09 02:30", 100.0, "2025-03-10"),
        make_delivery_row("wrong clock", "2030-01-01", 1.0, "2025-03-10"),
    ) == ([], 1)
    assert ingest(
        make_delivery_row("t2", "2025-03-09 23:59:59.999999", 50.0, "2025-03-12"),
        make_delivery_row("t3", "2025-03-11 12:00", 7.0, "2025-03-12"),
    ) == ([first_window], 1)
    closed_windows, state_row_count = ingest(
        make_delivery_row("too late", "2025-03-09 12:00", 1.0, "2025-03-20"),
        make_delivery_row("t4", "2025-03-20", 1.0, "2025-03-20"),
    )
    assert_same_rows(
        closed_windows,
        [first_window, ("a", at("2025-03-11"), at("2025-03-12"), 7.0, 1, 0)],
    )
    assert state_row_count == 1
