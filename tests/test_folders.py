"""Tests for landing folder ingestion and the CLI, using synthetic CSV files on disk."""

from __future__ import annotations

import hashlib
import json
import os
import time
from collections import Counter
from contextlib import nullcontext
from pathlib import Path
from random import Random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException

from tests import examples
from tests.comparing import row_multiset, read_stored_kpis
from tests.examples import make_example_files
from tillworks import cli
from tillworks.datasets import ITEMS
from tillworks.functions.dates import date_key
from tillworks.jobs.batches import Run
from tillworks.jobs.intake import Intake
from tillworks.jobs.repair import repair_quarantine
from tillworks.jobs.restore import restore_files
from tillworks.jobs.workflow import Workflow
from tillworks.operators.kpis import full_history_order_kpis, order_daily_kpis
from tillworks.sources import folders as folder_source
from tillworks.sources.folders import LandingFolder, read_csv, read_or_empty
from tillworks.sources.landing import (
    filter_data_files,
    split_files_into_chunks,
    read_file_lines,
    build_manifest,
)
from tillworks.sources.shop import Shop
from tillworks.storage.tables import create_small_df
from tillworks.streaming.ingest import ingest_folder, watch_folder


def write_landing_files(
    root: Path, files: dict[str, str | bytes], at: int = 1_000
) -> str:
    for key, body in files.items():
        path = root / key
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(body if isinstance(body, bytes) else body.encode())
        os.utime(path, (at, at))
    return str(root)


def read_loaded_items(warehouse):
    intake = Intake(warehouse)
    return intake.rows_of(intake.passed(), ITEMS.name)


@pytest.fixture
def command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda command_line: cli.main(command_line.split())


def test_listing_preserves_file_names_and_contents(spark, tmp_path):
    files = {
        "orders/a b+c%20é.csv": "x",
        "orders/deep/zero 100%.csv": "",
        "products/latin.csv": b"caf\xe9",
    }
    objects_df = LandingFolder(
        spark, write_landing_files(tmp_path / "raw drops", files)
    ).objects()
    assert row_multiset(
        build_manifest(filter_data_files(objects_df)),
        "object_key",
        "batch_no",
        "size_bytes",
    ) == Counter(zip(files, [1_000_000] * 3, [1, 0, 4], strict=True))
    assert row_multiset(
        split_files_into_chunks(filter_data_files(objects_df)), "bytes"
    ) == Counter([(b"x",), (b"",), (b"caf\xe9",)])


@pytest.mark.parametrize("chunk_bytes", [1, 7, 2**20])
def test_chunking_preserves_bytes_and_lines_at_any_chunk_size(
    spark, tmp_path, monkeypatch, chunk_bytes
):
    tokens = [
        b"a",
        "é".encode(),
        b",",
        b'"',
        b"\n",
        b"\n",
        b"\r\n",
        b"\r",
        b"\xef\xbb\xbf",
        b"\xff",
        b"\x00",
    ]
    files = {
        f"products/{n}.csv": b"".join(Random(n).choices(tokens, k=n % 20))
        for n in range(200)
    }
    rows = [
        (f"landing://{tmp_path.name}/{key}", 1_000_000, None, body)
        for key, body in files.items()
    ]
    table_df = filter_data_files(
        create_small_df(
            spark, rows, "uri string, batch_no bigint, landed_at timestamp, body binary"
        )
    )
    listing_df = filter_data_files(
        LandingFolder(spark, write_landing_files(tmp_path, files)).objects()
    )
    monkeypatch.setattr(folder_source, "CHUNK_BYTES", chunk_bytes)

    assert row_multiset(read_file_lines(listing_df)) == row_multiset(
        read_file_lines(table_df)
    )
    for chunks_df in (
        split_files_into_chunks(listing_df),
        split_files_into_chunks(table_df, lines_per_block=min(chunk_bytes, 100)),
    ):
        reassembled = dict.fromkeys(files, b"")
        for chunk in chunks_df.orderBy("chunk_no").collect():
            reassembled[chunk.uri.split("/", 3)[3]] += chunk.bytes
        assert reassembled == files


def test_read_fails_if_file_is_modified_after_listing(spark, tmp_path):
    listing_df = filter_data_files(
        LandingFolder(
            spark, write_landing_files(tmp_path, {"orders/a.csv": "old"}, at=1)
        ).objects()
    )
    write_landing_files(tmp_path, {"orders/a.csv": "new"}, at=2)
    with pytest.raises(PythonException, match="changed while it was read"):
        split_files_into_chunks(listing_df).collect()


@pytest.mark.parametrize("scheduled", [True, False])
def test_multi_chunk_files_are_loaded_repaired_and_restored(
    spark, warehouse, tmp_path, monkeypatch, scheduled
):
    files = {key: body.encode() for key, body in make_example_files(1).items()}
    files["order_items/latin.csv"] = files["order_items/part1.csv"].replace(
        b",shipped,", b",exp\xe9di\xe9,"
    )
    landing = LandingFolder(spark, write_landing_files(tmp_path / "raw", files))
    monkeypatch.setattr(folder_source, "CHUNK_BYTES", 100)
    if scheduled:
        assert Workflow(warehouse, steps=[]).run_on_folder(
            landing, Run.triggered_at(1_000)
        )
    else:
        ingest_folder(warehouse, landing)
    write_landing_files(tmp_path / "raw", dict.fromkeys(files, "overwritten"))

    intake = Intake(warehouse)
    assert row_multiset(read_loaded_items(warehouse), "row_no", "id") == Counter(
        (n, f"i{n}") for n in (1, 2, 3, 4)
    )
    assert row_multiset(intake.quarantine.read(), "final_key") == Counter(
        [("quarantine/order_items/latin.csv",)]
    )
    version = intake.quarantine.latest()
    assert row_multiset(intake.explain_quarantine(version), "reason") == Counter(
        {("sound",): 3, ("malformed",): 1}
    )
    assert row_multiset(
        repair_quarantine(warehouse, version), "total_rows", "rescued_rows"
    ) == Counter([(4, 3)])

    restored = restore_files(warehouse, str(tmp_path / "restored")).collect()
    assert len(restored) == (4 if scheduled else 1)
    for file in restored:
        body = files[file.uri.split("/", 3)[3]]
        assert (tmp_path / "restored" / file.path).read_bytes() == body
        assert (file.size_bytes, file.sha256) == (
            len(body),
            hashlib.sha256(body).hexdigest(),
        )


def test_read_csv_rejects_mismatched_headers(spark, tmp_path):
    root = write_landing_files(tmp_path, {"a.csv": "id,price\n1,2.5\n"})
    assert read_csv(spark, root).dtypes == [("id", "int"), ("price", "double")]
    write_landing_files(tmp_path, {"b.csv": "price,id\n2.5,1\n"})
    with pytest.raises(Py4JJavaError, match="does not conform"):
        read_csv(spark, root).collect()


def test_read_or_empty_returns_empty_df_until_table_exists(spark, tmp_path):
    df = read_or_empty(spark, str(tmp_path / "nothing"), "id bigint")
    assert (df.dtypes, df.count()) == ([("id", "bigint")], 0)
    spark.range(3).write.parquet(str(tmp_path / "nothing"))
    assert read_or_empty(spark, str(tmp_path / "nothing"), "id bigint").count() == 3


def test_cli_scheduled_runs_end_to_end(command, warehouse, tmp_path, capsys):
    path_args = f"--landing {tmp_path} --warehouse {warehouse.root}"
    assert command(f"run {path_args} --event-time 500") == cli.EXIT_GATE_CLOSED

    write_landing_files(
        tmp_path, {**make_example_files(1), "orders/empty.csv": ""}, at=1_000
    )
    write_landing_files(tmp_path, make_example_files(2), at=2_000)
    assert command(f"validate {path_args} --event-time 1000") == cli.EXIT_OK
    assert json.loads(capsys.readouterr().out)["summary"][1][
        "files_failed_to_validate"
    ] == ["orders/empty.csv"]
    assert [
        command(f"run {path_args} --event-time {event_time}")
        for event_time in (1000, 2000)
    ] == [cli.EXIT_OK] * 2
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )

    command(
        f"kpis category_level --warehouse {warehouse.root} --category Books --first 2024-03-01"
    )
    command(f"repair --warehouse {warehouse.root} --event-time 1000")
    stdout = capsys.readouterr().out
    assert "12.53" in stdout and "Toys" not in stdout and "lost" in stdout

    for record_type in cli.RECORD_READERS:
        command(f"show {record_type} --warehouse {warehouse.root}")
    stdout = capsys.readouterr().out
    assert "event time 500." in stdout and "quarantine/orders/empty.csv" in stdout

    for subcommand in (
        "compact",
        "republish",
        f"restore --to {warehouse.root}-restored --where dataset='products'",
    ):
        assert command(f"{subcommand} --warehouse {warehouse.root}") == cli.EXIT_OK
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )
    restored = [
        path.read_text() for path in Path(f"{warehouse.root}-restored").rglob("*.csv")
    ]
    assert restored == [make_example_files(1)["products/part1.csv"]]


def test_backfill_recomputes_partial_daily_kpis_in_batch_mode(
    command, warehouse, tmp_path, capsys
):
    for batch_no in (1, 2):
        write_landing_files(tmp_path, make_example_files(batch_no), at=batch_no)
        command(
            f"run --mode batch --landing {tmp_path} --warehouse {warehouse.root} --event-time {batch_no}"
        )
    assert read_stored_kpis(warehouse) == (
        examples.LAST_RUN_ORDER_KPIS,
        examples.LAST_RUN_CATEGORY_KPIS,
    )
    command(f"show rejects --warehouse {warehouse.root}")
    assert "null_category" in capsys.readouterr().out

    command(
        f"backfill --warehouse {warehouse.root} --first 2024-03-01 --last 2024-03-31"
    )
    assert read_stored_kpis(warehouse) == (
        examples.COMPLETE_ORDER_KPIS,
        examples.COMPLETE_CATEGORY_KPIS,
    )


def test_missing_landing_folder_raises_alert(command, warehouse, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        command(
            f"run --landing {tmp_path}/nothing --warehouse {warehouse.root} --event-time 1"
        )
    assert row_multiset(Workflow(warehouse).alerts.read(), "alert_type") == Counter(
        [("validator_error",)]
    )
    assert row_multiset(Workflow(warehouse).executions(), "state") == Counter(
        [("validator_error",)]
    )


@pytest.mark.parametrize("id_type", ["string", "bigint"])
def test_transform_processes_only_requested_batch(command, warehouse, folders, id_type):
    path_args = f"--tables {folders['sf0.001']} --warehouse {warehouse.root}"
    command(f"transform {path_args} --id-type {id_type} --mode batch --batch 3")
    shop = Shop(warehouse.spark, folders["sf0.001"])
    expected_df = order_daily_kpis(
        shop.orders.filter("batch_no = 3"), shop.items.filter("batch_no = 3")
    ).dropna()
    assert (
        read_stored_kpis(warehouse)[0]
        == row_multiset(expected_df.withColumn("order_date", date_key("order_date")))
        != Counter()
    )


def test_watch_loads_each_file_exactly_once(command, warehouse, tmp_path):
    for batch_no in (1, 2, 2):
        write_landing_files(tmp_path, make_example_files(batch_no))
        command(f"watch --landing {tmp_path} --warehouse {warehouse.root}")
    assert row_multiset(read_loaded_items(warehouse), "id") == Counter(
        (row[0],) for row in examples.ROWS[ITEMS]
    )


def test_watch_processes_empty_late_and_overwritten_files_exactly_once(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, str(tmp_path))
    items_csv = make_example_files(1)["order_items/part1.csv"]
    base_mtime = 10**8
    write_landing_files(tmp_path, {"order_items/a.csv": items_csv}, at=base_mtime)
    ingest_folder(warehouse, landing)
    write_landing_files(
        tmp_path,
        {"order_items/a.csv": "broken", "order_items/empty.csv": ""},
        at=base_mtime + 1,
    )
    write_landing_files(
        tmp_path, {"order_items/old.csv": items_csv}, at=base_mtime - 30 * 86_400
    )
    query = watch_folder(warehouse, landing, "1 second")
    deadline = time.monotonic() + 120
    while (
        query.isActive and len(query.recentProgress) < 2 and time.monotonic() < deadline
    ):
        query.awaitTermination(0.2)
    query.stop()

    validation_df = (
        Intake(warehouse)
        .verdicts.read()
        .selectExpr("substring_index(uri, '/', -1)", "status")
    )
    expected = [
        ("a.csv", "passed"),
        ("a.csv", "failed"),
        ("empty.csv", "failed"),
        ("old.csv", "passed"),
    ]
    assert row_multiset(validation_df) == Counter(expected)
    assert read_loaded_items(warehouse).count() == 8


def test_overwritten_pending_file_does_not_satisfy_completeness_gate(
    spark, warehouse, tmp_path
):
    files = make_example_files(1)
    landing = LandingFolder(spark, str(tmp_path))
    workflow = Workflow(warehouse, steps=[])
    item_files = {"order_items/part1.csv": files.pop("order_items/part1.csv")}
    for event_time, batch_files in {
        1: files,
        2: {**item_files, "orders/part1.csv": "broken"},
    }.items():
        write_landing_files(tmp_path, batch_files, event_time)
        assert not workflow.run_on_folder(landing, Run.triggered_at(event_time))
    actual = row_multiset(
        workflow.executions(), "files_quarantined", "files_waiting", "blocked_by"
    )
    assert actual == Counter([(0, 2, ("order_items",)), (1, 2, ("orders",))])


def test_listing_skips_fully_processed_folder_with_success_marker(
    spark, warehouse, tmp_path
):
    files = {
        key.replace("/", "/day1/"): body for key, body in make_example_files(1).items()
    }
    write_landing_files(
        tmp_path,
        {
            **files,
            "orders/day1/_SUCCESS": "",
            "orders/day2/_SUCCESS": "",
            "products/_SUCCESS": "",
        },
        at=1,
    )
    write_landing_files(tmp_path, {"orders/day2/deep/later.csv": ""}, at=5)
    landing = LandingFolder(spark, str(tmp_path))
    workflow = Workflow(warehouse, steps=[])
    assert workflow.run_on_folder(landing, Run.triggered_at(1))
    listed_keys = {
        row.object_key
        for row in filter_data_files(workflow.intake.listing(landing)).collect()
    }
    assert listed_keys == {
        "products/day1/part1.csv",
        "order_items/day1/part1.csv",
        "orders/day2/deep/later.csv",
    }


@pytest.mark.parametrize("mode", ["batch", "cumulative"])
def test_backfill_after_transform_requires_history_or_source_tables(
    command, warehouse, folders, mode
):
    tables_arg = f"--tables {folders['sf0.001']}"
    shop = Shop(warehouse.spark, folders["sf0.001"])
    backfill_command = (
        f"backfill --warehouse {warehouse.root} --first 2000-01-01 --last 2030-01-01"
    )
    command(
        f"transform {tables_arg} --warehouse {warehouse.root} --mode {mode} --id-type bigint --batch 3"
    )
    published_kpis = read_stored_kpis(warehouse)
    with (
        pytest.raises(ValueError, match="no history")
        if mode == "batch"
        else nullcontext()
    ):
        command(backfill_command)
    assert read_stored_kpis(warehouse) == published_kpis != (Counter(), Counter())

    command(f"{backfill_command} {tables_arg}")
    expected_df = full_history_order_kpis(shop.orders, shop.items).dropna()
    assert read_stored_kpis(warehouse)[0] == row_multiset(
        expected_df.withColumn("order_date", date_key("order_date"))
    )


@pytest.mark.parametrize(
    "other", ["run --mode cumulative", "validate --id-type bigint", "watch"]
)
def test_warehouse_rejects_change_of_mode_id_type_or_feed(
    command, warehouse, tmp_path, other
):
    warehouse.bind(feed="run", mode="batch", id_type="string")
    with pytest.raises(ValueError, match="cannot become"):
        command(
            f"{other} --landing {tmp_path} --warehouse {warehouse.root} {'--event-time 2' * (other != 'watch')}"
        )


def test_cli_lists_queries_and_saves_results(command, spark, folders, tmp_path, capsys):
    command("queries")
    assert "dedup_orders" in capsys.readouterr().out
    command(f"query dedup_orders --tables {folders['odd']} --output {tmp_path}/result")
    assert "copies" in spark.read.parquet(f"{tmp_path}/result").columns


def test_validate_requires_event_time(command, tmp_path):
    with pytest.raises(SystemExit):
        command(f"validate --landing {tmp_path} --warehouse {tmp_path}")
