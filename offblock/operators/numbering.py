"""Global row numbering without the single-task bottleneck of an unpartitioned window."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from offblock.operators.frames import aggregate, derive, create_lookup_df
from offblock.operators.running_sums import with_prefix_sums
from offblock.sources.scratch import Workspace, materialize

# monotonically_increasing_id stores the per-partition row counter in its lower 33 bits.
_ROW_COUNTER_MASK = (1 << 33) - 1
_NEIGHBOUR_BLOCK_ROWS = 4096
_RANK_BLOCK_BITS = 10
_RANK_WORDS = [f"_word_{n}" for n in range((1 << _RANK_BLOCK_BITS) // 64)]
# About 80 MB of bitmaps, which cover half a billion consecutive integers.
MAX_BROADCAST_BLOCKS = 500_000


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Rows are range-partitioned, which also splits a skewed leading key, and numbered within each
    partition. They are then materialized so the boundaries stay fixed even if executors are lost,
    and each partition is offset by the row count of those before it. Only one count per partition
    is collected. ``order_by`` should be unique; ties are numbered arbitrarily.
    """
    partitioned_df = derive(
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by),
        _range="spark_partition_id()",
        _index=f"monotonically_increasing_id() & {_ROW_COUNTER_MASK}",
    )
    partitioned_df = materialize(partitioned_df, "numbered")
    partition_sizes = dict(sorted(partitioned_df.groupBy("_range").count().collect()))
    offsets = zip(partition_sizes, accumulate(partition_sizes.values(), initial=start))
    offsets_df = create_lookup_df(df.sparkSession, offsets, "_range int, _start bigint")
    return partitioned_df.join(offsets_df, "_range").selectExpr(
        "* EXCEPT (_range, _index, _start)", f"_start + _index AS {name}"
    )


class DenseRankIndex:
    """Bitmap index for dense ranking by a unique integer column, for rows too wide to copy.

    One narrow scan builds a bitmap of the values in each block of consecutive integers. A row's
    rank is the number of set bits below its own, so rows are neither sorted nor materialized, and
    are shuffled only if there are too many bitmaps to broadcast. Ties require a sort within each
    block and are numbered arbitrarily.
    """

    def __init__(self, df: DataFrame, order_by: str, workspace: Workspace):
        self._order = order_by
        self._place = {
            "_block": f"shiftright({order_by}, {_RANK_BLOCK_BITS})",
            "_word": f"shiftright({order_by}, 6) & {len(_RANK_WORDS) - 1}",
            "_bit": f"shiftleft(1L, int({order_by} & 63))",
        }
        word_exprs = {
            word: f"bit_or(if(_word = {n}, _bit, 0L))"
            for n, word in enumerate(_RANK_WORDS)
        }
        blocks = aggregate(
            derive(df, **self._place), ["_block"], _size="count(*)", **word_exprs
        )
        blocks = workspace.keep(
            with_prefix_sums(blocks, [], ["_block"], workspace, _before="_size")
        )
        set_bit_count = " + ".join(f"bit_count({word})" for word in _RANK_WORDS)
        num_blocks, self._has_ties = blocks.selectExpr(
            "count(*)", f"bool_or(_size > {set_bit_count})"
        ).first()
        self._blocks = (
            broadcast(blocks) if num_blocks <= MAX_BROADCAST_BLOCKS else blocks
        )

    def number(self, df: DataFrame, name: str, start: int = 1) -> DataFrame:
        """Add column ``name`` with consecutive numbers from ``start`` to the indexed rows."""
        if self._has_ties:
            rank_in_block = (
                f"row_number() OVER (PARTITION BY _block ORDER BY {self._order}) - 1"
            )
        else:
            lower_bits_mask = f"~shiftleft(-1L, int({self._order} & 63))"
            rank_in_block = " + ".join(
                f"if(_word < {n}, 0, bit_count({word} & if(_word = {n}, {lower_bits_mask}, -1L)))"
                for n, word in enumerate(_RANK_WORDS)
            )
        joined_df = derive(df, **self._place).join(self._blocks, "_block")
        return joined_df.selectExpr(
            *df.columns, f"{start}L + _before + {rank_in_block} AS {name}"
        )


def with_previous_row(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_size: int = _NEIGHBOUR_BLOCK_ROWS,
) -> DataFrame:
    """Add a ``previous`` struct of the preceding row's ``columns``, null for a group's first row.

    Equivalent to ``lag`` per group, but scales to any group size: each window covers a block of
    ``block_size`` consecutive rows, and each block's last row is duplicated into the next block.
    """
    current_block = f"_position div {block_size}"
    next_row_block = f"(_position + 1) div {block_size}"
    numbered_df = add_row_numbers(df, [*group_by, *order_by], "_position", start=0)
    exploded_df = derive(
        numbered_df, _block=f"explode(sequence({current_block}, {next_row_block}))"
    )

    window = "OVER (PARTITION BY _block ORDER BY _position)"
    key = f"struct({', '.join(group_by)})"
    values = f"struct({', '.join(columns)})"
    previous_expr = f"if(lag({key}) {window} <=> {key}, lag({values}) {window}, NULL)"
    lagged_df = derive(exploded_df, previous=previous_expr)
    return lagged_df.filter(f"_block = {current_block}").drop("_position", "_block")
