"""Bloom filter that flags rows that may match a set of keys, without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of rows to broadcast. With 16 million keys, the false positive rate is 4%.
SLOTS = 2**21


def sift(
    rows: DataFrame, wanted: DataFrame, flag: str, slots: int = SLOTS
) -> DataFrame:
    """Add a ``flag`` column that is true for all rows matching ``wanted`` and false for most others.

    Rows are matched on the columns of ``wanted`` using a Bloom filter of at most ``slots`` 64-bit
    words, so the broadcast size is bounded regardless of the number of keys. More keys only
    increase the false positive rate.
    """
    slot, mask = _word_and_mask(xxhash64(*wanted.columns), slots)
    bloom_filter = wanted.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_word"))
    might_contain = col("_word").bitwiseAND(mask).eqNullSafe(mask)
    return (
        rows.join(broadcast(bloom_filter), slot == col("_slot"), "left")
        .withColumn(flag, might_contain)
        .drop("_slot", "_word")
    )


def _word_and_mask(key_hash: Column, slots: int) -> tuple[Column, Column]:
    """Return the word index for a hash and the mask of its three bits within that word."""
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftright(key_hash, shift).bitwiseAND(63),
        )
        for shift in (40, 46, 52)
    )
    return pmod(key_hash, lit(slots)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
