"""Repair of raw export rows: blanks, numbers, fill-down and quarantine.

`mark_rows` keeps every raw row and adds the typed, filled values together
with the reason a row cannot be used, so the repaired rows and the quarantine
list come from one plan and every raw row lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.text import (
    blank_to_null,
    is_numeral,
    strip_apostrophes,
    to_decimal,
    truncated_int,
)
from tillroll.operators.fill import DEFAULT_BLOCK_ROWS, forward_fill, with_fill_blocks
from tillroll.rules import (
    DEFAULT_RULES,
    EXPORT_COLUMNS,
    FILL_COLUMNS,
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    Rules,
)

REPAIRED_COLUMNS: tuple[str, ...] = (
    "export_id", "row_no", "order_id", "order_ts", "pos_name", "salesperson", "customer",
    "status", "journal", "product", "category", "unit_price", "quantity", "discount_pct",
    "discount_fixed", "subtotal",
)

NUMBER_TYPES: dict[str, tuple[int, int]] = {
    "unit_price": (14, 3),
    "discount_pct": (7, 4),
    "discount_fixed": (14, 3),
    "subtotal": (14, 3),
}


def normalize_blanks(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Turns blank cells (null, empty, null tokens) of the export fields into nulls."""
    return raw.withColumns({c: blank_to_null(c, rules.null_tokens) for c in EXPORT_COLUMNS})


def mark_rows(
    raw: DataFrame,
    rules: Rules = DEFAULT_RULES,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    keep_number_text: bool = False,
) -> DataFrame:
    """Every raw row with its repaired values plus `reason` and `field`.

    Order of the checks: a blank subtotal ('no_subtotal'); a number field that
    is not a numeral once apostrophes are removed, or does not fit its type
    ('bad_number', first failing field); a product, category, order date or journal that is still blank
    after the fill ('nothing_above', first blank field). Rows dropped by the
    first two checks do not feed the fill. `reason` is null for kept rows.
    With `keep_number_text`, the cleaned number texts stay as `<field>_text`.
    """
    df = normalize_blanks(with_fill_blocks(raw, ["export_id"], "row_no", block_rows), rules)
    stripped = {c: strip_apostrophes(c) for c in NUMBER_COLUMNS}
    df = df.withColumns(stripped)
    if keep_number_text:
        df = df.withColumns({f"{c}_text": F.col(c) for c in NUMBER_COLUMNS})

    fitted = {c: to_decimal(c, *t) for c, t in NUMBER_TYPES.items()} | {"quantity": truncated_int("quantity")}
    bad = [(c, F.col(c).isNotNull() & (~is_numeral(c) | fitted[c].isNull())) for c in NUMBER_COLUMNS]
    first_bad = F.coalesce(*[F.when(cond, F.lit(c)) for c, cond in bad])
    early_reason = F.when(F.col("subtotal").isNull(), F.lit("no_subtotal")).when(
        first_bad.isNotNull(), F.lit("bad_number")
    )
    df = df.withColumn("_early", early_reason).withColumn(
        "field", F.when(F.col("_early") == "bad_number", first_bad)
    )
    # Dropped rows must not pass their values to the rows below.
    df = df.withColumns(
        {c: F.when(F.col("_early").isNull(), F.col(c)) for c in FILL_COLUMNS}
    )
    df = forward_fill(df, FILL_COLUMNS, ["export_id"], "row_no", block_rows, blocked=True)

    still_blank = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED_COLUMNS])
    df = df.withColumn(
        "reason",
        F.coalesce(F.col("_early"), F.when(still_blank.isNotNull(), F.lit("nothing_above"))),
    ).withColumn(
        "field", F.when(F.col("_early").isNull(), still_blank).otherwise(F.col("field"))
    )

    typed = {
        c: F.coalesce(to_decimal(c, p, s), F.lit(0).cast(f"decimal({p},{s})"))
        for c, (p, s) in NUMBER_TYPES.items()
        if c != "subtotal"
    }
    typed["subtotal"] = to_decimal("subtotal", *NUMBER_TYPES["subtotal"])
    typed["quantity"] = F.coalesce(truncated_int("quantity"), F.lit(0))
    return df.withColumns(typed).drop("_early")


def repaired_rows(marked: DataFrame) -> DataFrame:
    """Rows that survive the repair, in the repaired export schema."""
    return marked.filter(F.col("reason").isNull()).select(*REPAIRED_COLUMNS)


def quarantined_rows(marked: DataFrame) -> DataFrame:
    """Rows the repair leaves out, with reason and failing field."""
    return marked.filter(F.col("reason").isNotNull()).select("export_id", "row_no", "reason", "field")


def repair_export(raw: DataFrame, rules: Rules = DEFAULT_RULES, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Dense, typed rows of each export in file order; see `mark_rows`."""
    return repaired_rows(mark_rows(raw, rules, block_rows))
