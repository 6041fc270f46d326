"""Rule-based document quality filtering and host-level blocking.

Quality metrics are computed for each document and checked against thresholds. Failures are then
aggregated by host, and each host's failure rate is shrunk towards a beta prior fitted to all hosts
(empirical Bayes), since rates from small samples are unreliable. A host whose failure rate is
significantly too high is blocked and all its documents are dropped, including those that pass the
rules. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    WORD_PATTERN,
    document_key,
    let,
    null_last_key,
    pack_row,
    text_or_empty,
    unpack_row,
)
from ledgerloom.operators.joins import join_dimension, anti_join
from ledgerloom.sources.scratch import materialize

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SYMBOL_PATTERN = "[#*$%&|<>]+"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality metrics and for the per-host failure rate."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.25
    max_duplicate_line_share: float = 0.6
    mean_word_length: tuple[float, float] = (2.0, 20.0)
    max_host_failure_rate: float = 0.5
    # Posterior standard deviations by which a host's rate must exceed the threshold to be blocked.
    host_confidence: float = 2.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the quality metrics, failed rules, host status and ``kept`` flag for each input row.

    Null text is treated as empty and fails the word count rule. Documents with a null host are
    subject only to the document-level rules. Duplicate rows are evaluated and counted separately,
    and ``doc_id`` may be null. Text is never truncated. Other columns are ignored, and empty input
    produces empty output.
    """
    return _apply_quality_rules(docs, rules, host_col).drop(
        "key", *DOCUMENT_KEY_COLUMNS
    )


def filter_quality_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all original columns."""
    rejected_df = (
        _apply_quality_rules(docs, rules, host_col)
        .filter(~F.col("kept"))
        .select("key", *DOCUMENT_KEY_COLUMNS)
    )
    packed_df = docs.select(
        pack_row(), null_last_key(F.col(host_col)).alias("key"), *document_key()
    )
    return unpack_row(anti_join(packed_df, rejected_df))


def evaluate_hosts(
    results_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each host's smoothed failure rate and blocked flag from ``host`` and ``failed``.

    A host is blocked if its rate is significantly above both the threshold and the mean host rate,
    so a uniformly low-quality corpus loses only the documents that fail the rules individually.
    """
    host_stats_df = (
        results_df.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(F.count("*").alias("documents"), F.count_if("failed").alias("failures"))
    )
    prior_mean, prior_strength = _fit_beta_prior(host_stats_df)
    effective_count = F.col("documents") + prior_strength
    rate = (F.col("failures") + prior_mean * prior_strength) / effective_count
    margin = rules.host_confidence * F.sqrt(rate * (1 - rate) / (effective_count + 1))
    is_blocked = rate - margin > max(rules.max_host_failure_rate, prior_mean)
    return host_stats_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": is_blocked}
    )


def _fit_beta_prior(host_stats_df: DataFrame) -> tuple[float, float]:
    """Estimate the beta-binomial prior's mean and strength by the method of moments."""
    rate = F.col("failures") / F.col("documents")
    mean, variance, sampling_noise = host_stats_df.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not variance or sampling_noise >= 1:
        return mean or 0.0, STRONGEST_PRIOR
    # Subtract sampling noise to isolate the between-host variance.
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / correlation - 1 if correlation > 0 else STRONGEST_PRIOR
    return mean, min(max(strength, WEAKEST_PRIOR), STRONGEST_PRIOR)


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    host_name = F.col(host_col).cast("string").alias("host")
    metrics_df = docs.select(
        "doc_id", host_name, *document_key(), _quality_metrics().alias("measures")
    )
    metrics_df = materialize(metrics_df).select("*", "measures.*")
    base_conditions, extra_conditions = _build_failure_conditions(rules)
    failed_rule_names = [
        F.when(condition, name)
        for name, condition in (base_conditions | extra_conditions).items()
    ]
    checked_df = metrics_df.withColumns(
        {
            "key": null_last_key(F.col("host")),
            "base_failed": F.greatest(*base_conditions.values()),
            "failed_rules": F.concat_ws(",", *failed_rule_names),
        }
    ).withColumn("failed", F.col("failed_rules") != "")
    host_status_df = evaluate_hosts(checked_df, rules).select(
        null_last_key(F.col("host")).alias("key"), "host_failure_rate", "host_blocked"
    )
    joined_df = join_dimension(checked_df, host_status_df, "key", "left").fillna(
        {"host_blocked": False}
    )
    is_kept = (~F.col("failed") & ~F.col("host_blocked")).alias("kept")
    detail_cols = [
        "failed_rules",
        "host",
        "host_failure_rate",
        "host_blocked",
        "key",
        *DOCUMENT_KEY_COLUMNS,
    ]
    return joined_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", is_kept, *detail_cols
    )


def _build_failure_conditions(
    rules: QualityRules,
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the failure conditions of the base rules and the extra rules, keyed by rule name."""
    n_words = F.col("n_words")
    min_length, max_length = rules.mean_word_length
    base_conditions = {
        "too_short": n_words < rules.min_words,
        "repeated_words": 100 * F.col("n_repeat_words")
        > rules.max_repeat_percent * n_words,
    }
    extra_conditions = {
        "symbols": F.col("n_symbols") > rules.max_symbols_per_word * n_words,
        "repeated_lines": F.col("n_dup_lines")
        > rules.max_duplicate_line_share * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(
            min_length * n_words, max_length * n_words
        ),
    }
    return base_conditions, extra_conditions


def _quality_metrics() -> Column:
    text = text_or_empty()

    def compute_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.length(text)
            - F.length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_metrics(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated trigram. Sorting the hashes keeps this O(n log n)."""

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            prev_trigram = F.get(sorted_trigrams, i - 1)
            next_trigram = F.get(sorted_trigrams, i + 1)
            return (trigram["hash"] == prev_trigram["hash"]) | (
                trigram["hash"] == next_trigram["hash"]
            )

        starts = F.filter(sorted_trigrams, is_duplicate)["start"]
        word_positions = F.transform(
            starts, lambda start: F.array(start, start + 1, start + 2)
        )
        return F.size(F.array_distinct(F.flatten(word_positions)))

    def count_from_hashes(hashes: Column) -> Column:
        trigrams = F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(F.sort_array(trigrams), count_covered_words)
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    trigram_hashes = F.transform(
        starts, lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])
    )
    return F.when(F.size(words) > 3, let(trigram_hashes, count_from_hashes)).otherwise(
        0
    )
