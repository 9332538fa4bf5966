"""Mergeable ID sets that support partial aggregation before a shuffle.

An exact set is a bitmap of 64-bit words: group by `bitmap_word_index`, aggregate
`bitmap_bit_mask` with `bit_or`, then sum `bit_count` for the distinct count. Duplicate IDs take
no extra space, and IDs in the same word share one row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A HyperLogLog sketch with 2**14 registers takes 16 kB and has a standard error of about 0.8%.
SKETCH_LG_CONFIG_K = 14


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit bitmap word that holds a long ID."""
    return F.shiftright(id_column, 6)


def bitmap_bit_mask(id_column: str) -> Column:
    """Return a 64-bit mask with only the ID's bit set."""
    bit_position = F.col(id_column).bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
