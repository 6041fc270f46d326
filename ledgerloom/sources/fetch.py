"""Batched document fetching on executors through a pluggable transport."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.schemas import INT, LONG, TEXT, build_schema

log = logging.getLogger(__name__)

# A transport takes a batch of request rows and the attempt number, and returns one response per row:
# a dict with the raw JSON "body" and an optional "response_id". It raises OSError on failure.
Transport = Callable[[list[dict], int], list[dict]]

_FETCH_RESULT_SCHEMA = build_schema(tries=INT, response_id=LONG, body=TEXT)


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum number of attempts per batch and the delay between attempts."""

    tries: int = 3
    wait_seconds: float = 5.0

    def __post_init__(self):
        if self.tries < 1:
            raise ValueError("a batch needs at least one try")


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _is_success_response(body: str | None) -> bool:
    try:
        document = json.loads(body or "", parse_constant=_reject_json_constant)
    except (ValueError, RecursionError):
        return False
    return isinstance(document, dict) and document.get("error") is None


def _send_with_retry(
    transport: Transport, calls: list[dict], retry: RetryPolicy
) -> tuple[int, list[dict]]:
    for attempt in range(1, retry.tries + 1):
        if attempt > 1:
            time.sleep(retry.wait_seconds)
        try:
            responses = transport(calls, attempt)
        except OSError as error:
            log.warning(
                "try %d of a batch of %d calls failed: %s", attempt, len(calls), error
            )
            continue
        if len(responses) == len(calls) and all(
            _is_success_response(r["body"]) for r in responses
        ):
            return attempt, responses
    return retry.tries, [{}] * len(calls)


def fetch_batches(
    requests_df: DataFrame,
    key_columns: list[str],
    transport: Transport,
    retry: RetryPolicy = RetryPolicy(),
    max_connections: int | None = None,
) -> DataFrame:
    """Send requests grouped by ``batch`` and return ``key_columns``, tries, response_id and body.

    If any response reports an error, the entire batch is retried. A batch that exhausts its
    retries has null bodies. At most ``max_connections`` batches are in flight at once. The result
    is lazy, so materialize it before reading it more than once.
    """

    def fetch_batch(batch: pa.Table) -> pa.Table:
        attempts, responses = _send_with_retry(transport, batch.to_pylist(), retry)
        result_columns = {
            "tries": pa.array([attempts] * len(responses), pa.int32()),
            "response_id": pa.array(
                [response.get("response_id") for response in responses], pa.int64()
            ),
            "body": pa.array(
                [response.get("body") for response in responses], pa.string()
            ),
        }
        return pa.table({key: batch[key] for key in key_columns} | result_columns)

    if max_connections:
        requests_df = requests_df.repartition(max_connections, "batch")
    schema = StructType(
        [*(requests_df.schema[key] for key in key_columns), *_FETCH_RESULT_SCHEMA]
    )
    return requests_df.groupBy("batch").applyInArrow(fetch_batch, schema)


def collect_recorded_responses(
    responses_df: DataFrame, key: str, retry: RetryPolicy
) -> DataFrame:
    """Collect the first ``retry.tries`` responses per key into ``recorded``, in arrival order."""
    arrival_rank = F.row_number().over(Window.partitionBy(key).orderBy("response_id"))
    replayable_df = responses_df.withColumn("arrival", arrival_rank).filter(
        F.col("arrival") <= retry.tries
    )
    sorted_responses = F.array_sort(F.collect_list(F.struct("response_id", "body")))
    return replayable_df.groupBy(key).agg(sorted_responses.alias("recorded"))


def replay_transport(calls: list[dict], attempt: int) -> list[dict]:
    """Return each request's k-th ``recorded`` response on attempt k, or its last if it has fewer."""
    return [call["recorded"][:attempt][-1] for call in calls]
