"""Helpers shared by the tests."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa

from ledgerloom import schemas
from ledgerloom.sources import files as file_handling
from ledgerloom.sources.literals import create_dataframe

DEFAULT_TIMESTAMP = datetime(2013, 6, 21, 12)


def make_rpc_response(result, error=None) -> str:
    return json.dumps({"result": result, "error": error, "id": "0"})


def make_response_rows(*requests_and_bodies, first_id=0):
    """Build response rows with sequential IDs from ``(*request_columns, body)`` tuples."""
    indexed_responses = enumerate(requests_and_bodies, first_id)
    return [
        (response_id, *request, 1, DEFAULT_TIMESTAMP, body)
        for response_id, (*request, body) in indexed_responses
    ]


def make_transfers_df(spark, edges):
    rows = [
        (f"t{i}", str(src), "x", str(dst), "x", 1.0, DEFAULT_TIMESTAMP)
        for i, (src, dst) in enumerate(edges)
    ]
    return create_dataframe(spark, rows, schemas.TRANSFERS)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _sort_key(row):
    """Build a sort key with non-float values first, so they take precedence over rounding errors."""
    exact_keys = [repr(value) for value in row if not isinstance(value, float | None)]
    float_keys = [
        (value is None, value or 0.0)
        for value in row
        if isinstance(value, float | None)
    ]
    return exact_keys, float_keys


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-30)
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, with a relative tolerance of 1e-9 for floats."""
    actual = actual.collect() if hasattr(actual, "collect") else actual
    actual, expected = (
        sorted(sorted(map(tuple, rows), key=repr), key=_sort_key)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), (actual[:20], expected[:20])
    for left, right in zip(actual, expected):
        assert _is_close(left, right), (left, right)


def assert_matches_sql(df, sql: str, data_dir: str, free=()) -> list:
    """Assert that ``df`` matches the SQL result, ignoring ``free`` columns, and return its rows."""
    expected = run_sql(sql, data_dir)
    assert [name for name in df.columns if name not in free] == expected.column_names
    rows = df.collect()
    actual = [[row[name] for name in expected.column_names] for row in rows]
    assert_same_rows(actual, [row.values() for row in expected.to_pylist()])
    return rows


def run_in_parallel(func, cases) -> list:
    """Apply ``func`` to the cases concurrently, since small jobs mostly wait on the scheduler."""
    with ThreadPoolExecutor() as pool:
        return list(pool.map(func, cases))


def data_files(path) -> list[Path]:
    return sorted(Path(path).rglob("part-*.parquet"))


def corrupt_data_pages(files) -> None:
    """Corrupt Parquet data pages so that reading rows fails, leaving the footers intact."""
    for file in files:
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        file.write_bytes(
            content[:4].ljust(len(content) - footer_size, b"\xff")
            + content[-footer_size:]
        )
        file.with_name(f".{file.name}.crc").unlink()


def run_with_crash_after_moves(max_moves: int, job) -> bool:
    """Run ``job``, crashing it if it exceeds ``max_moves`` file moves. Return whether it crashed."""
    remaining_moves = iter(range(max_moves))
    original_move = file_handling.move

    def move_or_crash(*args):
        if next(remaining_moves, None) is None:
            raise InterruptedError
        original_move(*args)

    try:
        with mock.patch.multiple(file_handling, move=move_or_crash, _own_paths=set()):
            job()
    except InterruptedError:
        return True
    return False


@contextmanager
def session_settings(spark, settings: dict):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_executed_plan(df) -> str:
    """Execute ``df`` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
