"""Forward fill in file order that scales across partitions.

A blank cell of an export takes the last non-blank value above it. One window
over a whole export would put the export in a single task, so the rows are cut
into fixed-size blocks of consecutive positions:

1. each block is filled on its own with `last(ignorenulls)`;
2. a plain aggregate takes every block's last value per column (one row per
   block), without filling it first;
3. on that small table a window over the preceding blocks of the same
   partition gives the carry into each block;
4. the carry is joined back and fills what the block could not.

Steps 1 and 2 read the same shuffle on (partition, block), so the input is
scanned and moved once; only the block table (rows / block_rows entries) moves
again, and adaptive execution broadcasts it when it is small. Task size is
bounded by block_rows whatever the size of an export, so one huge export does
not become one huge task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

DEFAULT_BLOCK_ROWS = 1 << 15
BLOCK_COL = "_fill_block"
# Marks between and in place of cells while rows are shuffled.
CELL_END, NULL_CELL = "\x1f", "\x1e"


def with_fill_blocks(
    df: DataFrame, partition_cols: Sequence[str], order_col: str, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Adds the block column and hash-partitions rows by (partition, block).

    This is the shuffle the fill needs anyway. Per-row work placed between
    this call and `forward_fill(..., blocked=True)` runs after the shuffle,
    spread over all its partitions, instead of in the scan tasks (a file
    with few row groups is read by few tasks).

    The block column holds the partition columns and the block's number, and
    is never null itself. As one key it serves the shuffle, the window and the
    join of the carry, so the rows move once.

    Text columns travel as one text, which takes about half the room of
    separate cells. It also keeps Spark from shuffling the rows once for each
    choice of columns that a reader makes. They are sorted in that form, in the
    order that the window and the block table need. Sorting the separate cells
    there would take several times the memory, and spill.
    """
    if block_rows < 1:
        raise ValueError("block_rows must be positive")
    part = list(partition_cols)
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in part]
    number = F.expr(f"`{order_col}` div {int(block_rows)}").alias("number")
    cells = F.array(*[F.col(c) for c in texts]).cast("array<string>")
    # Cells that hold one of the marks themselves travel as they are.
    whole = F.array_join(cells, "")
    marked = whole.contains(CELL_END) | whole.contains(NULL_CELL)
    staged = df.select(
        *[F.col(c) for c in df.columns if c not in texts and c not in part],
        F.struct(*part, number).alias(BLOCK_COL),
        F.when(~marked, F.array_join(cells, CELL_END, NULL_CELL)).alias("_joined"),
        F.when(marked, cells).alias("_cells"),
    ).repartition(BLOCK_COL).sortWithinPartitions(BLOCK_COL, order_col)
    # One small expression per cell keeps the code that Spark generates short enough for the JVM to compile.
    parted = F.transform(F.split("_joined", CELL_END, -1), lambda x: F.nullif(x, F.lit(NULL_CELL)))
    staged = staged.withColumn("_texts", F.coalesce("_cells", parted))
    places = {c: F.get("_texts", F.lit(i)).alias(c) for i, c in enumerate(texts)}
    places |= {c: F.col(BLOCK_COL)[c].alias(c) for c in part}
    return staged.select(*[places.get(c, F.col(c)) for c in df.columns], BLOCK_COL)


def forward_fill(
    df: DataFrame,
    cols: Sequence[str],
    partition_cols: Sequence[str],
    order_col: str,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    blocked: bool = False,
) -> DataFrame:
    """Replace nulls in `cols` by the last non-null value above, per partition.

    `order_col` must be a non-negative integer position (such as a 1-based
    row number); rows are processed in its order within `partition_cols`.
    Values never cross partitions. Other columns pass through unchanged.
    With `blocked`, `df` comes from `with_fill_blocks` with the same
    arguments and keeps its block column.
    """
    part = list(partition_cols)
    blk = BLOCK_COL
    staged = df if blocked else with_fill_blocks(df, part, order_col, block_rows)

    in_block = Window.partitionBy(blk).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = staged.select(
        *[F.col(c) for c in staged.columns if c not in cols],
        *[F.last(c, ignorenulls=True).over(in_block).alias(c) for c in cols],
    )

    tails = staged.groupBy(blk).agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col(order_col))).alias(c) for c in cols]
    )
    places = tails.select("*", *[F.col(blk)[c].alias(c) for c in part], F.col(blk)["number"].alias("_number"))
    before = Window.partitionBy(*part).orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    carry = places.select(blk, *[F.last(c, ignorenulls=True).over(before).alias(f"_carry_{c}") for c in cols])
    joined = filled.join(carry, blk, "left")
    out = joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_carry_{c}")).alias(c) if c in cols else F.col(c)
            for c in df.columns
            if c != blk
        ]
    )
    return out
