"""Join helpers that handle key skew and tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from tickerloom.storage.scratch import stage

BROADCAST_ROWS_SETTING = "spark.tickerloom.broadcastRows"
_BROADCAST_ROWS = 2_000_000
_BITMAP_WORDS = 1 << 21

# Results are joined back on both id and text hash, so null or duplicate ids cause no mismatches.
ROW_KEY = ["doc_id", "text_hash"]


def text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def select_keyed_texts(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select `doc_id`, `text_hash` and `text`, cast to the types the operators expect."""
    return documents.select(
        col("doc_id").cast("long"), text_hash(), col("text").cast("string"), *extra_cols
    )


def select_keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `ROW_KEY` and the full input `row`, nested in a struct to avoid name collisions."""
    return select_keyed_texts(documents, struct("*").alias("row")).drop("text")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame, row_size: Column | None = None) -> bool:
    """Check if a narrow staged table is small enough to broadcast. `row_size` weights rows with arrays."""
    limit = int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(_BROADCAST_ROWS)))
    return (
        df.count() if row_size is None else df.agg(F.sum(row_size)).first()[0] or 0
    ) <= limit


def broadcast_if_small(df: DataFrame, row_size: Column | None = None) -> DataFrame:
    """Add a broadcast hint to a staged table if it is small enough; otherwise it is shuffled."""
    return broadcast(df) if fits_broadcast(df, row_size) else df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on `keys`, treating nulls as equal."""
    right_keys = {key: f"other_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def prefilter_by_bitmap(df: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Semi-join `df` to `keys_df` on `column` without shuffling `df`, allowing false positives.

    The values are hashed into a bitmap of at most `_BITMAP_WORDS` rows, which is broadcast.
    """

    def add_bit_position(input_df: DataFrame) -> DataFrame:
        word = shiftright("hash", 6).bitwiseAND(_BITMAP_WORDS - 1)
        bit = expr("shiftleft(1L, int(hash & 63))")
        return input_df.withColumn("hash", xxhash64(column)).withColumns(
            {"word": word, "bit": bit}
        )

    by_word = add_bit_position(keys_df).groupBy(col("word").alias("marked"))
    bitmap = broadcast(by_word.agg(bit_or("bit").alias("bits")))
    is_bit_set = expr("word = marked AND bits & bit != 0")
    return add_bit_position(df).join(bitmap, is_bit_set, "left_semi").select(df.columns)


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
    row_size: Column | None = None,
) -> DataFrame:
    """Left-join a staged table with one row per key, using a broadcast if small or salting otherwise.

    The `load` column of `lookup_df` estimates how many rows of `df` have each key.
    """
    if fits_broadcast(lookup_df, row_size):
        return df.join(broadcast(lookup_df.drop("load")), keys, "left")
    df, lookup_df = salt_join_sides(df, lookup_df, keys, salt_cols)
    return df.join(lookup_df, [*keys, "lane"], "left").drop("lane")


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
    row_size: Column | None = None,
) -> DataFrame:
    """Inner-join a staged table with any number of rows per key, using a broadcast or salted join.

    If `lookup_df` is too large to broadcast, an extra pass over `df` counts the rows per key.
    """
    if fits_broadcast(lookup_df, row_size):
        return df.join(broadcast(lookup_df), keys)
    key_counts = stage(df.groupBy(*keys).agg(count("*").alias("load")), "key-loads")
    df, salted_keys = salt_join_sides(df, key_counts, keys, salt_cols)
    return df.join(lookup_df.join(salted_keys, keys), [*keys, "lane"]).drop("lane")


def salt_join_sides(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a salt column, `lane`, to both sides so no salted key exceeds half an average partition.

    Rows of a hot key (one with a high `load`) are salted by hashing `salt_cols`, and the key's row
    in `lookup_df` is replicated for each salt value. There are fewer than two hot keys per shuffle
    partition, which bounds the size of the broadcast.
    """
    total_rows = lookup_df.agg(F.sum("load")).first()[0] or 0
    rows_per_salt = total_rows // (2 * get_shuffle_partitions(df.sparkSession)) + 1
    num_salts = greatest(ceil(col("load") / rows_per_salt), lit(1))
    hot_keys = lookup_df.filter(num_salts > 1).select(*keys, num_salts.alias("lanes"))
    salt = coalesce(pmod(xxhash64(*salt_cols), "lanes"), lit(0))
    return (
        df.join(broadcast(hot_keys), keys, "left")
        .withColumn("lane", salt)
        .drop("lanes"),
        lookup_df.withColumn("lane", explode(sequence(lit(0), num_salts - 1))).drop(
            "load"
        ),
    )
