"""Select the most frequent rows of a count table, bounded so the result can be broadcast."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BANDS_PER_DOUBLING = 16


def get_most_frequent(counts_df: DataFrame, limit: int) -> pa.Table:
    """Return at most ``limit`` rows with the highest ``count``, keeping or dropping ties together.

    The cutoff comes from a log-scale histogram of at most 1,024 bands, which avoids a global sort.
    """
    band = F.floor(F.log2("count") * BANDS_PER_DOUBLING)
    remaining = limit
    for band_id, num_rows in sorted(
        counts_df.groupBy(band).count().collect(), reverse=True
    ):
        remaining -= num_rows
        if remaining < 0:
            return counts_df.filter(band > band_id).toArrow()
    return counts_df.toArrow()
