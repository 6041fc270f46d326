"""Bootstrap gazetteers of given names and surnames from a corpus, starting from short seed lists.

A capitalised word is supported by its neighbour if the pair follows a cue such as "Dear", or if the
neighbour is a seed name. Each distinct neighbour counts once, so duplicate texts have no effect.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import decode_texts, pieces
from ledgerloom.llm.documents import text_or_empty
from ledgerloom.llm.pii_labelers import Gazetteers, find_name_pairs

# Minimum number and fraction of a word's distinct neighbours that must support it to be learned.
MIN_SUPPORT = 2
MIN_SUPPORT_RATIO = 0.2


def learn_gazetteers(
    docs: DataFrame, seeds: Gazetteers = Gazetteers(), most_words: int = 200_000
) -> Gazetteers:
    """Return ``seeds`` extended with the names that have enough support across ``docs``.

    The result is sent to every task, so only the top ``most_words`` words by support are added,
    with ties broken by code point. Null texts, empty texts and duplicate rows have no effect. Empty
    input returns the seeds.
    """
    pairs_df = (
        _extract_name_pairs(docs, seeds)
        .groupBy("role", "word", "neighbour")
        .agg(F.expr("max(backed) b"))
    )
    support_df = pairs_df.groupBy("role", "word").agg(
        F.expr("count_if(b) backers"), F.expr("count(*) n")
    )
    threshold = F.greatest(F.lit(MIN_SUPPORT), F.col("n") * MIN_SUPPORT_RATIO)
    ranked_df = support_df.filter(F.col("backers") >= threshold).orderBy(
        F.desc("backers"), "word", "role"
    )
    learned = {"given_names": [], "surnames": []}
    for role, word in ranked_df.select("role", "word").take(most_words):
        learned[role].append(word)
    return seeds.extended(**learned)


def _extract_name_pairs(docs: DataFrame, seeds: Gazetteers) -> DataFrame:
    def extract_pairs(batches):
        for chunk in pieces(batches):
            rows = set()
            for text in decode_texts(chunk.column(0)):
                for first, last, has_cue in find_name_pairs(text):
                    if seeds.not_names.isdisjoint((first, last)):
                        rows.add(
                            (
                                "given_names",
                                first,
                                last,
                                has_cue or last in seeds.surnames,
                            )
                        )
                        rows.add(
                            (
                                "surnames",
                                last,
                                first,
                                has_cue or first in seeds.given_names,
                            )
                        )
            if rows:
                columns = list(map(list, zip(*rows)))
                yield pa.record_batch(columns, ["role", "word", "neighbour", "backed"])

    schema = "role string, word string, neighbour string, backed boolean"
    return docs.select(text_or_empty()).mapInArrow(extract_pairs, schema)
