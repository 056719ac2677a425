"""Tests that streaming results are independent of batch boundaries, failures and restarts."""

import datetime as dt
import json
import os
import shutil
import threading
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from millrace.plans.prices import live as prices
from millrace.plans.prices.tick_models import tick_prediction_stream
from millrace.plans.telemetry import live as aircraft
from millrace.plans.telemetry.states import LEDGER_TABLE, state_batch_load
from tests.support import plain_telemetry
from tests.support.plans import get_final_plan
from tests.support.tables import (
    assert_same_rows,
    reopen_warehouse,
    collect_dicts,
    read_table_rows,
    collect_tuples,
    write_table,
)


class IncrementalFileSource:
    """A copy of the input tables where one table starts empty and gains files via `deliver()`."""

    def __init__(self, source_dir, base_dir, table):
        self.data_dir = str(base_dir / "data")
        self.target = base_dir / "data" / f"{table}.parquet"
        self.waiting = sorted(Path(source_dir, self.target.name).iterdir())
        shutil.copytree(
            source_dir, self.data_dir, ignore=shutil.ignore_patterns(self.target.name)
        )
        self.target.mkdir()

    def deliver(self):
        """Atomically add the next file, with an mtime one year before the previous file's."""
        file = self.waiting.pop()
        staged_path = shutil.copy(file, self.target / f".{file.name}")
        os.utime(staged_path, (0, 1_700_000_000 + len(self.waiting) * 365 * 86_400))
        (self.target / file.name).symlink_to(staged_path)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (state_batch_load, "state_polls"),
        (aircraft.state_live_publish, "state_polls"),
        (aircraft.live_area_relay, "state_polls"),
        (aircraft.landing_zone_retrain, "state_polls"),
        (aircraft.state_stream_ingest, "state_messages"),
        (aircraft.state_stream_scoring, "state_messages"),
        (prices.tick_stream_ingest, "price_ticks"),
        (prices.tick_enrichment_stream, "price_ticks"),
        (prices.latest_price_stream, "price_ticks"),
        (prices.tick_candles_stream, "price_ticks"),
    ],
)
def test_incremental_runs_match_single_run(
    spark, roughened_dir, tmp_path, warehouse, job, table
):
    expected = collect_dicts(job(spark, roughened_dir))
    source = IncrementalFileSource(roughened_dir, tmp_path, table)
    source.deliver()
    job(spark, source.data_dir, warehouse).count()
    source.deliver()
    warehouse = reopen_warehouse(warehouse)
    job(spark, source.data_dir, warehouse).count()
    source.deliver()
    assert_same_rows(collect_dicts(job(spark, source.data_dir, warehouse)), expected)
    assert_same_rows(
        collect_dicts(job(spark, source.data_dir, reopen_warehouse(warehouse))),
        expected,
    )


@pytest.mark.parametrize(
    ("job", "step", "last_table"),
    [
        (aircraft.landing_zone_retrain, "replace_partitions", aircraft.LANDED_MOMENTS),
        (prices.tick_enrichment_stream, "append_batch", prices.ENRICHED_TABLE),
        (prices.tick_candles_stream, "replace_partitions", prices.CANDLES),
    ],
)
def test_restart_after_mid_batch_failure_is_idempotent(
    spark, roughened_dir, warehouse, monkeypatch, job, step, last_table
):
    original_write = getattr(warehouse, step)
    write_counts = Counter()

    def write_then_fail(name, *args, **kwargs):
        result = original_write(name, *args, **kwargs)
        write_counts[name] += 1
        if write_counts[last_table] == 2:
            raise OSError("stopped before the checkpoint")
        return result

    monkeypatch.setattr(warehouse, step, write_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped before the checkpoint"):
        job(spark, roughened_dir, warehouse, files_per_batch=1)
    resumed_df = job(
        spark, roughened_dir, reopen_warehouse(warehouse), files_per_batch=1
    )
    assert_same_rows(
        collect_dicts(resumed_df), collect_dicts(job(spark, roughened_dir))
    )


def test_restart_after_scoring_failure_is_idempotent(
    spark, roughened_dir, warehouse, monkeypatch
):
    original_predict = aircraft._predict_velocity

    def predict_or_fail(*args):
        return original_predict(*args).filter(
            "if(message_id = 7, raise_error('lost'), true)"
        )

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost"
    ):
        patch.setattr(aircraft, "_predict_velocity", predict_or_fail)
        aircraft.state_stream_scoring(
            spark, roughened_dir, warehouse, files_per_batch=1
        )
    resumed_df = aircraft.state_stream_scoring(
        spark, roughened_dir, reopen_warehouse(warehouse)
    )
    assert_same_rows(
        collect_dicts(resumed_df),
        collect_dicts(aircraft.state_stream_scoring(spark, roughened_dir)),
    )


def test_retry_after_ledger_write_failure_is_idempotent(
    spark, small_dir, warehouse, monkeypatch
):
    original_append = warehouse.append_batch

    def fail_on_ledger_append(name, *args):
        if name == LEDGER_TABLE:
            raise OSError("stopped")
        original_append(name, *args)

    monkeypatch.setattr(warehouse, "append_batch", fail_on_ledger_append)
    with pytest.raises(OSError, match="stopped"):
        state_batch_load(spark, small_dir, warehouse)
    reopened = reopen_warehouse(warehouse)
    loaded_df = state_batch_load(spark, small_dir, reopened)
    assert_same_rows(
        collect_dicts(loaded_df), plain_telemetry.expected_batch_states(small_dir)
    )
    assert reopened.table(LEDGER_TABLE).count() == len(
        read_table_rows(small_dir, "state_polls")
    )


def write_price_bars(data_dir, epoch, **closes):
    bars = [
        {"row_id": epoch, "asset": a, "epoch_s": epoch, "close_price": c}
        for a, c in closes.items()
    ]
    return write_table(data_dir, "price_bars", bars)


def write_price_ticks(data_dir, **tick_ids):
    ingestion_time = dt.datetime(2025, 11, 28, tzinfo=dt.timezone.utc)
    ticks = [
        {
            "tick_id": tick_id,
            "asset": asset,
            "ingestion_time": ingestion_time,
            "price_usd": 1.0,
        }
        for asset, tick_id in tick_ids.items()
    ]
    return write_table(data_dir, "price_ticks", ticks)


def test_bars_arriving_mid_stream_enrich_later_ticks(
    spark, tmp_path, warehouse, monkeypatch
):
    write_price_bars(tmp_path, 60, a=10.0)
    data_dir = write_price_ticks(tmp_path, a=1)
    original_append = warehouse.append_batch

    def add_input_after_first_batch(name, df, batch_id):
        original_append(name, df, batch_id)
        if (name, batch_id) == (prices.ENRICHED_TABLE, 0):
            write_price_bars(tmp_path, 120, a=11.0, b=20.0)
            write_price_ticks(tmp_path, a=2, b=3)

    monkeypatch.setattr(warehouse, "append_batch", add_input_after_first_batch)
    enriched_df = prices.tick_enrichment_stream(spark, data_dir, warehouse, timeout=15)
    closes = dict(collect_tuples(enriched_df.select("tick_id", "batch_latest_close")))
    assert closes == {1: 10, 2: 11, 3: 20}


@pytest.mark.parametrize("job", [prices.tick_enrichment_stream, tick_prediction_stream])
def test_tick_is_deferred_until_its_asset_has_a_bar(spark, tmp_path, warehouse, job):
    def run_and_collect_tick_ids():
        return sorted(
            row.tick_id
            for row in job(spark, str(tmp_path), reopen_warehouse(warehouse)).collect()
        )

    write_price_bars(tmp_path, 60, a=10.0)
    write_price_ticks(tmp_path, a=1, b=2)
    assert run_and_collect_tick_ids() == [1]
    write_price_bars(tmp_path, 120, b=20.0)
    assert run_and_collect_tick_ids() == [1, 2]
    write_price_bars(tmp_path, 180, b=21.0)
    write_price_ticks(tmp_path, b=3)
    assert run_and_collect_tick_ids() == [1, 2, 3]


def test_malformed_tick_message_is_written_to_rejects(
    spark, tmp_path, warehouse, monkeypatch
):
    def to_truncated_messages(quotes_df, schema):
        return quotes_df.selectExpr("concat('{\"tick_id\":', tick_id) AS body")

    monkeypatch.setattr(prices, "to_messages", to_truncated_messages)
    assert prices.tick_stream_ingest(
        spark, write_price_ticks(tmp_path, a=1), warehouse
    ).isEmpty()
    rejects_df = warehouse.table(f"{prices.TICKS_TABLE}_rejects").select("body")
    assert collect_tuples(rejects_df) == [('{"tick_id":1',)]


@pytest.mark.parametrize(
    ("job", "table", "day"),
    [
        (aircraft.state_stream_scoring, aircraft.LIVE_PREDICTIONS, "publish_date"),
        (prices.tick_candles_stream, prices.CANDLES, "candle_date"),
    ],
)
def test_date_filter_prunes_partitions_without_aggregation(
    spark, small_dir, warehouse, job, table, day
):
    job(spark, small_dir, warehouse)
    df = reopen_warehouse(warehouse).table(table)
    plan = get_final_plan(df.filter(col(day) == df.first()[day]))
    assert f"PartitionFilters: [isnotnull({day}" in plan and "Aggregate" not in plan


def test_stream_ingests_late_files_and_stops_at_timeout(spark, roughened_dir, tmp_path):
    source = IncrementalFileSource(roughened_dir, tmp_path, "price_ticks")
    source.deliver()
    source.deliver()
    delivery_timer = threading.Timer(3, source.deliver)
    delivery_timer.start()
    ticks_df = prices.tick_stream_ingest(spark, source.data_dir, timeout=8)
    delivery_timer.join()
    assert ticks_df.count() == len(read_table_rows(roughened_dir, "price_ticks"))
    assert spark.streams.active == []


def test_restart_after_timeout_completes_ingestion(spark, roughened_dir, warehouse):
    aircraft.state_stream_ingest(
        spark, roughened_dir, warehouse, timeout=0.1, files_per_batch=1
    )
    states_df = aircraft.state_stream_ingest(spark, roughened_dir, warehouse)
    assert_same_rows(
        collect_dicts(states_df),
        plain_telemetry.parse_queued_messages(roughened_dir)[0],
    )


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="price_ticks"):
        prices.tick_candles_stream(spark, str(tmp_path))


def test_landing_zone_json_files_are_loaded_exactly_once(spark, tmp_path, warehouse):
    def write_and_retrain(file_name, altitudes):
        states = [
            [*[None] * 8, False, 50 + alt / 10, 0, 0, None, alt] for alt in altitudes
        ]
        (tmp_path / file_name).write_text(json.dumps({"states": states}, indent=2))
        summary_df = aircraft.landing_zone_retrain(
            spark, "", warehouse, landing_dir=str(tmp_path)
        )
        return summary_df.first()

    assert write_and_retrain("1.json", [100]).training_rows == 1
    assert write_and_retrain("2.json.part", [900]).training_rows == 1
    assert write_and_retrain("2.json", [200, 400]) == pytest.approx(
        (3, 50, 0.1, 0, 0, 0), abs=1e-9
    )
