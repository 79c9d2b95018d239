"""Helpers for building rows and comparing results."""

import json
import math
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa

from recfunnel.workspace import get_shared_dir


def utc(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2025-06-01 for time-only values such as ``10:05``."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-06-01 {text}"
    ).replace(tzinfo=UTC)


def collect_sorted_rows(df) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, with timestamps in UTC."""
    table = df.toArrow()
    return sorted(
        zip(*[_values(column, UTC) for column in table.columns]), key=_row_sort_key
    )


def get_executed_plan(df) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.toArrow()
    return get_current_plan(df).partition("== Initial Plan ==")[0]


def get_current_plan(df) -> str:
    """Return the current physical plan without executing the DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, overrides: dict[str, str]):
    """Temporarily override Spark session configs, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def traffic(spark):
    """Yield a counter that is populated with the block's Spark task metrics on exit.

    ``rows`` and ``bytes`` are shuffle write totals, and ``results`` is the total task result size in bytes.
    ``workers`` is the maximum number of concurrent Python workers required by a single task.
    """
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    totals = Counter()
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    with TemporaryDirectory() as log_dir:
        log_uri = jvm.java.net.URI(Path(log_dir).as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "events", jvm.scala.Option.empty(), log_uri, log_conf
        )
        sc.listenerBus().waitUntilEmpty()
        listener.start()
        sc.addSparkListener(listener)
        try:
            yield totals
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        for event in map(json.loads, Path(log_dir, "events").read_text().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                totals["rows"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals["bytes"] += task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                totals["results"] += task_metrics["Result Size"]
            if stage_info := event.get("Stage Info"):
                scopes = {
                    rdd["Scope"] for rdd in stage_info["RDD Info"] if "Scope" in rdd
                }
                operators = [json.loads(scope)["name"] for scope in scopes]
                totals["workers"] = max(
                    totals["workers"],
                    sum("Arrow" in operator for operator in operators),
                )
    assert totals["results"]


def list_scratch_files(spark) -> set[Path]:
    """Return the part files currently under the session's shared directory."""
    return set(Path(get_shared_dir(spark)).rglob("part-*"))


def run_sql(folder: str, statement: str, **table_overrides: str) -> pa.Table:
    """Run DuckDB SQL on the Parquet tables in ``folder``. ``table_overrides`` maps names to replacement queries."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        for name, query in table_overrides.items():
            connection.from_arrow(pa.table(connection.sql(query))).create_view(name)
        return pa.table(connection.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal schemas and rows, ignoring row order. Relative tolerance is 1e-9 for doubles and 1e-6 for floats."""
    assert [(f.name, _type_name(f.type)) for f in actual.schema] == [
        (f.name, _type_name(f.type)) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    tolerances = [
        1e-6 if "float" in _type_name(field.type) else 1e-9 for field in actual.schema
    ]
    actual_rows, expected_rows = (
        sorted(zip(*map(_values, table.columns)), key=_row_sort_key)
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} is not {expected_row}"


def _values(column: pa.ChunkedArray, tz=None) -> list:
    return (
        column.cast(pa.timestamp("us", tz))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{_type_name(data_type.value_type)}>"
    if pa.types.is_struct(data_type):
        return f"struct<{', '.join(f'{field.name}: {_type_name(field.type)}' for field in data_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _row_sort_key(row: tuple) -> list:
    return [
        (
            (0,)
            if value is None
            else (1,) if isinstance(value, float | list | dict) else (2, value)
        )
        for value in row
    ]


def _is_close(found, wanted, tolerance: float) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=tolerance, abs_tol=tolerance / 1000)
    if isinstance(found, dict) and isinstance(wanted, dict):
        found, wanted = list(found.values()), list(wanted.values())
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(found, wanted)
        )
    return found == wanted
