"""Parse and deduplicate raw node responses, and classify failures.

A response is *valid* if its body is exactly one complete JSON object with a non-null ``result`` and
a null or absent ``error``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from ledgerloom.operators.joins import prefilter_by_broadcast
from ledgerloom.schemas import LONG, TEXT, build_schema
from ledgerloom.sources.scratch import MaterializedResult, materialize_with_metrics

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def _with_envelope(responses: DataFrame, result_type: DataType) -> DataFrame:
    """Add ``envelope`` (result, error), null unless the body is exactly one object of that schema.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect this,
    the body is wrapped in an array between two sentinels that contain its hash. The parser finds
    both sentinels with exactly one value between them only if the body is well-formed.
    """
    body_hash = F.xxhash64("body")
    prefix = F.format_string('{"values":[{"error":%d},', body_hash)
    wrapped = F.concat(prefix, "body", F.format_string(',{"error":%d}]}', body_hash))
    schema = build_schema(
        values=ArrayType(build_schema(result=result_type, error=TEXT)), unparsed=TEXT
    )
    # The generator blocks predicate pushdown, so downstream filters do not each reparse the body.
    parsed = responses.select(
        "*", F.inline(F.array(F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)))
    )
    is_well_formed = F.isnull("unparsed") & (F.array_size("values") == 3)
    for sentinel_index in (0, 2):
        is_well_formed &= F.get("values", sentinel_index)["error"] == body_hash.cast(
            "string"
        )
    return parsed.select(
        *responses.columns, F.when(is_well_formed, F.get("values", 1)).alias("envelope")
    )


def with_result(responses: DataFrame, result_type: DataType = TEXT) -> DataFrame:
    """Add ``result`` as ``result_type`` (raw JSON by default); null for an invalid response."""
    result = F.when(F.isnull("envelope.error"), F.col("envelope.result"))
    return (
        _with_envelope(responses, result_type)
        .withColumn("result", result)
        .drop("envelope")
    )


def save_parsed(parsed: DataFrame) -> MaterializedResult:
    """Materialize parsed responses so that downstream readers do not parse them again.

    Only responses with a null ``result`` keep their body; the ``bad`` metric counts them.
    """
    is_invalid = F.isnull("result")
    return materialize_with_metrics(
        parsed.withColumn("body", F.when(is_invalid, F.col("body"))),
        bad=F.count_if(is_invalid),
    )


def prefilter_responses(
    responses: DataFrame, requests: MaterializedResult
) -> DataFrame:
    """Keep all responses to ``requests``, dropping others where possible without shuffling bodies.

    The matching ID range is computed from the narrow columns first. IDs increase over time, so
    filtering on that range lets a nightly load's scan skip the bodies from all earlier nights.
    """
    candidates = prefilter_by_broadcast(responses, requests)
    min_id, max_id = candidates.agg(F.min("response_id"), F.max("response_id")).first()
    return candidates.filter(F.col("response_id").between(min_id, max_id))


def get_first_valid_responses(parsed: DataFrame, key: str) -> DataFrame:
    """Return the ``response_id`` and ``result`` of the earliest valid response per request ``key``."""
    return (
        parsed.filter(F.isnotnull("result"))
        .groupBy(key)
        .agg(
            F.min("response_id").alias("response_id"),
            F.min_by("result", "response_id").alias("result"),
        )
    )


def with_failure_reason(responses: DataFrame) -> DataFrame:
    """Add the failure ``reason`` (null for a valid response) and the node's ``error_code``."""
    has_node_error = F.isnotnull("envelope.error")
    reason = (
        F.when(F.isnull("body") | (F.col("body") == ""), "no_body")
        .when(F.isnull("envelope"), "not_an_object")
        .when(has_node_error, "node_error")
        .when(F.isnull("envelope.result"), "no_result")
    )
    error_code = F.from_json("body", build_schema(error=build_schema(code=LONG)))[
        "error"
    ]["code"]
    return _with_envelope(responses, TEXT).select(
        *responses.columns,
        reason.alias("reason"),
        F.when(has_node_error, error_code).alias("error_code")
    )


def get_unusable_responses(parsed: DataFrame) -> DataFrame:
    """Return responses with a null result; otherwise valid ones get the reason 'unusable_result'."""
    rejected = with_failure_reason(parsed.filter(F.isnull("result")).drop("result"))
    return rejected.fillna({"reason": "unusable_result"})
