"""Client for querying a running node with batched JSON-RPC over HTTP."""

import base64
import http.client
import json
import os
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.fetch import RetryPolicy, Transport, fetch_batches

# Default URL of a local node and the timeout for a batch request.
NODE_URL = "http://127.0.0.1:8332"
TIMEOUT_SECONDS = 10.0


@dataclass(frozen=True)
class HttpTransport:
    """Sends a batch of calls, each a ``method`` with JSON ``params``, as one authenticated POST."""

    url: str
    user: str
    password: str = field(repr=False)
    timeout: float = TIMEOUT_SECONDS
    opener: Callable = urllib.request.urlopen

    @classmethod
    def from_environment(cls, url: str = NODE_URL) -> "HttpTransport":
        """Create a transport using the RPC_USER and RPC_PASSWORD environment variables."""
        missing_vars = [
            name for name in ("RPC_USER", "RPC_PASSWORD") if not os.environ.get(name)
        ]
        if missing_vars:
            raise ValueError(f"set {' and '.join(missing_vars)} to reach the node")
        return cls(url, os.environ["RPC_USER"], os.environ["RPC_PASSWORD"])

    def __call__(self, calls: list[dict], attempt: int) -> list[dict]:
        """Return one response per call, matched by id because the node may respond out of order."""
        try:
            with self.opener(
                self._request(calls), timeout=self.timeout
            ) as http_response:
                bodies_by_id = {
                    response["id"]: json.dumps(response)
                    for response in json.load(http_response)
                }
        except (ValueError, TypeError, KeyError, http.client.HTTPException) as error:
            raise OSError(
                f"the node's reply is not a JSON-RPC batch: {error!r}"
            ) from error
        return [
            {"body": bodies_by_id.get(request_id)} for request_id in range(len(calls))
        ]

    def _request(self, calls: list[dict]) -> urllib.request.Request:
        batch = [
            dict(
                jsonrpc="2.0",
                id=request_id,
                method=call["method"],
                params=json.loads(call["params"]),
            )
            for request_id, call in enumerate(calls)
        ]
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        request = urllib.request.Request(self.url, json.dumps(batch).encode())
        request.add_header("Content-Type", "application/json")
        request.add_unredirected_header("Authorization", f"Basic {token}")
        return request


@dataclass(frozen=True)
class Node:
    """Makes one RPC call per DataFrame row, with at most ``connections`` batches in flight."""

    transport: Transport
    retry: RetryPolicy = RetryPolicy()
    connections: int = 4

    def call(self, method: str, requests_df: DataFrame, **params: Column) -> DataFrame:
        """Call ``method`` for each row, grouped by ``batch``, and add the response ``body``."""
        param_columns = [column.alias(name) for name, column in params.items()]
        params_json = (
            F.to_json(F.struct(*param_columns)) if param_columns else F.lit("[]")
        )
        calls_df = requests_df.withColumns(
            {"method": F.lit(method), "params": params_json}
        )
        responses_df = self.send(calls_df, requests_df.columns)
        return responses_df.withColumn("response_id", F.xxhash64(*requests_df.columns))

    def send(self, calls_df: DataFrame, key_columns: list[str]) -> DataFrame:
        """Send prepared calls through the transport."""
        return fetch_batches(
            calls_df, key_columns, self.transport, self.retry, self.connections
        )
