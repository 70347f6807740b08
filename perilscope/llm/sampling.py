"""Size-bounded sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 2**52


def bounded_sample(
    df: DataFrame, key_col: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample at most `max_rows` rows, taking those with the lowest hashes of the unique `key_col`.

    `df` should be materialized. A pre-filter keeps about twice `max_rows`, which bounds the input
    to the final sort.
    """
    hash_bucket = pmod(xxhash64(key_col, lit(seed)), lit(_NUM_HASH_BUCKETS))
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(hash_bucket < fraction * _NUM_HASH_BUCKETS)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )
