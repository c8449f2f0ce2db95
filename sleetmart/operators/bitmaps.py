"""Bitmap encoding of integer sets, for broadcasting sets that would be too large as a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnotnull, lit, shiftright

from sleetmart.operators.checkpoints import (
    Lookup,
    broadcast_limit,
    build_lookup,
    checkpoint_with_metrics,
)

# Multiplier on the broadcast limit for bitmaps, since each byte avoids shuffling up to eight full rows.
BROADCAST_FACTOR = 4

_BLOCK_BITS = 10
_WORDS_PER_BLOCK = 2**_BLOCK_BITS // 64
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK + 64


def build_bitmaps(df: DataFrame, column: str, *group_columns: str) -> Lookup:
    """Aggregate an integer column into a bitmap (``_words``) and row count (``_size``) per group and ``_block``.

    The ``unmarked`` metric counts the rows that set no new bit because their value is null or a duplicate.
    """
    words = (
        f"bit_or(if({_word_index_sql(column)} = {word}, shiftleft(1L, {_bit_offset_sql(column)}), 0L))"
        for word in range(_WORDS_PER_BLOCK)
    )
    blocks = df.groupBy(*group_columns, block_index(column)).agg(
        expr(f"array({', '.join(words)}) AS _words"), count("*").alias("_size")
    )
    null_or_duplicate_count = expr(
        "sum(aggregate(_words, _size, (rest, word) -> rest - bit_count(word)))"
    )
    checkpointed, metrics = checkpoint_with_metrics(
        blocks, rows=count("*"), unmarked=null_or_duplicate_count
    )
    block_count = metrics.pop("rows")
    return Lookup(
        checkpointed,
        block_count * _BLOCK_BYTES
        <= BROADCAST_FACTOR * broadcast_limit(df.sparkSession),
        block_count,
        metrics,
    )


def block_index(column: str) -> Column:
    """Return the index of the block containing a value's bit, aliased as ``_block``."""
    return shiftright(column, _BLOCK_BITS).alias("_block")


def rank_in_block(column: str) -> Column:
    """Return a value's zero-based rank within its block by counting the lower set bits in ``_words``."""
    prefix_count_sql = " + ".join(
        f"if({_word_index_sql(column)} > {word}, bit_count(_words[{word}]), 0)"
        for word in range(_WORDS_PER_BLOCK - 1)
    )
    return expr(
        f"{prefix_count_sql} + bit_count(_words[{_word_index_sql(column)}] & ~shiftleft(-1L, {_bit_offset_sql(column)}))"
    )


def with_membership(
    df: DataFrame, members: DataFrame, column: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true where the integer ``column`` has a match in ``members``. Nulls never match.

    Avoids shuffling ``df`` unless the member set is too large or too sparse for its bitmap to be broadcast.
    """
    bitmaps = build_bitmaps(members, column)
    if not bitmaps.is_small:
        lookup = build_lookup(
            members.select(column, lit(True).alias(flag_column)).distinct()
        )
        return df.join(lookup.table, column, "left").select(
            *df.columns, isnotnull(flag_column).alias(flag_column)
        )
    is_set = expr(
        f"getbit(_words[{_word_index_sql(column)}], {_bit_offset_sql(column)}) <=> 1"
    )
    joined = df.select("*", block_index(column)).join(bitmaps.table, "_block", "left")
    return joined.select(*df.columns, is_set.alias(flag_column))


def bitmap_semi_join(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Semi join on an integer column using :func:`with_membership`."""
    return (
        with_membership(df, members, column, "_is_member")
        .filter("_is_member")
        .drop("_is_member")
    )


def bitmap_anti_join(df: DataFrame, members: DataFrame, column: str) -> DataFrame:
    """Anti join on an integer column using :func:`with_membership`."""
    return (
        with_membership(df, members, column, "_is_member")
        .filter("NOT _is_member")
        .drop("_is_member")
    )


def _word_index_sql(column: str) -> str:
    return f"int(shiftright(`{column}`, 6) & {_WORDS_PER_BLOCK - 1})"


def _bit_offset_sql(column: str) -> str:
    return f"int(`{column}` & 63)"
