"""Test named queries against their reference SQL across datasets, batching and failures."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.plans import alerts, telemetry
from fleetlens.plans.catalog import QUERIES, get_reference_sql
from fleetlens.sources.dataset import TABLES
from tests.building import append_parquet_file
from tests.comparing import assert_matches_sql
from tests.odd_data import make_edge_case_tables
from tests.stopping import run_with_injected_failures, simulate_executor_loss

# Queries with JSON text that SQL can't reproduce: name -> (JSON column, SQL for the other columns).
PARTIAL_SQL_REFERENCES = {
    "alert_routing": ("payload", alerts.ROUTED_ALERTS_SQL),
    "alerts_to_outbox_with_photo": ("body", alerts.ILLUSTRATED_ALERTS_SQL),
    "telemetry_json_export": ("line", telemetry.EXPORTED_MESSAGES_SQL),
}
QUERIES_WITH_REFERENCE_SQL = [
    name
    for name in QUERIES
    if get_reference_sql(name) or name in PARTIAL_SQL_REFERENCES
]

STREAMS_IN_OFFSET_ORDER = ["stream_alert_throttle", "stream_battery_alerts"]
STREAMS = [
    *STREAMS_IN_OFFSET_ORDER,
    "telemetry_ingest",
    "stream_dedup_ingest",
    "stream_fanout",
    "drone_status_upsert",
    "daily_totals_refresh",
    "alert_routing",
    "alert_outbox",
    "alerts_to_outbox_with_photo",
    "history_archive",
    "image_store",
    "photos_to_store",
    "stream_photo_match",
    "stream_fleet_report",
    "stream_batch_monitor",
    "stream_violation_windows",
    "stream_failure_rate",
    "stream_silent_drones",
]


def assert_matches_reference_sql(name, result_df, data_dir):
    excluded_column, reference_sql = PARTIAL_SQL_REFERENCES.get(
        name, ("", get_reference_sql(name))
    )
    assert_matches_sql(result_df.drop(excluded_column), reference_sql, data_dir)


@pytest.fixture(scope="module")
def outcomes() -> dict:
    return {}


@pytest.fixture
def side_by_side(request, outcomes):
    """Return a runner that checks a test's selected queries concurrently and caches the results.

    Each check mostly waits on small Spark jobs, so this is several times faster than a serial run.
    """

    def run_check(check, name: str) -> None:
        test_func = request.function
        if test_func not in outcomes:
            cases = [
                item for item in request.session.items if item.function is test_func
            ]
            query_names = [case.callspec.params["name"] for case in cases]
            with ThreadPoolExecutor(4) as pool:
                outcomes[test_func] = {
                    query_name: pool.submit(check, query_name)
                    for query_name in query_names
                }
        outcomes[test_func][name].result()

    return run_check


def make_query_checker(spark, data_dir):
    def check(name: str) -> None:
        assert_matches_reference_sql(name, QUERIES[name](spark, data_dir), data_dir)

    return check


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_data, side_by_side, name):
    side_by_side(make_query_checker(spark, sample_data), name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES_WITH_REFERENCE_SQL if name not in STREAMS]
)
def test_query_matches_sql_on_edge_case_data(spark, odd_data, side_by_side, name):
    side_by_side(make_query_checker(spark, odd_data), name)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_empty_data(spark, empty_data, side_by_side, name):
    side_by_side(make_query_checker(spark, empty_data), name)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_estimates_handle_empty_data(spark, empty_data, side_by_side, name):
    def check(name: str) -> None:
        rows = QUERIES[name](spark, empty_data).collect()
        assert len(rows) == (3 if name == "failure_odds_by_temperature" else 0)

    side_by_side(check, name)


@pytest.mark.parametrize("name", STREAMS)
def test_batching_and_restarts_do_not_change_results(
    spark, tmp_path, monkeypatch, side_by_side, name
):
    """Publish the edge-case topics in three batches, out of offset order for most jobs."""
    for module in {inspect.getmodule(QUERIES[stream]) for stream in STREAMS}:
        # Reuse the run directory so that calling a query again resumes its job.
        monkeypatch.setattr(
            module, "new_run_folder", lambda _, run_name: f"{tmp_path}/runs/{run_name}"
        )

    def check(name: str) -> None:
        query = QUERIES[name]
        data_dir = tmp_path / name
        tables = make_edge_case_tables()
        topics = {
            table: tables.pop(table) for table in TABLES if table.endswith("_topic")
        }
        for table, rows in tables.items():
            append_parquet_file(data_dir / f"{table}.parquet", TABLES[table], rows)

        def publish_batch(batch_index: int) -> None:
            for topic, rows in topics.items():
                ordered_rows = rows[
                    len(rows) * batch_index // 3 : len(rows) * (batch_index + 1) // 3
                ]
                batch_rows = (
                    ordered_rows
                    if name in STREAMS_IN_OFFSET_ORDER
                    else rows[batch_index::3]
                )
                append_parquet_file(
                    data_dir / f"{topic}.parquet", TABLES[topic], batch_rows
                )

        publish_batch(0)
        query(spark, str(data_dir))
        publish_batch(1)
        run_with_injected_failures(lambda: query(spark, str(data_dir)))
        publish_batch(2)
        assert_matches_reference_sql(name, query(spark, str(data_dir)), data_dir)

    side_by_side(check, name)


@pytest.mark.parametrize(
    "name", ["stream_alert_throttle", "photos_to_store", "violation_cases"]
)
def test_executor_loss_does_not_change_results(spark, odd_data, monkeypatch, name):
    simulate_executor_loss(spark, monkeypatch)
    make_query_checker(spark, odd_data)(name)
