"""Checks of uploads and exports: profiles, quarantine counts, duplicates and overlaps.

Every job takes (spark, root) and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.classify import branch_token, is_app_label, order_day, payment_label
from tillroll.functions.dates import month_first_day, yearmonth
from tillroll.functions.text import blank_to_null, is_blank
from tillroll.operators.fill import BLOCK_COL, DEFAULT_BLOCK_ROWS, with_fill_blocks
from tillroll.operators.profile import (
    blank_counts,
    cleaned_decimal,
    order_groups,
    row_fingerprints,
    token_counts,
    unpivot_counts,
)
from tillroll.operators.repair import REPAIRED_COLUMNS, mark_rows
from tillroll.operators.reshape import order_totals
from tillroll.plans import base
from tillroll.plans.base import LINES_SQL_CTE, REPAIRED_SQL_CTE, _blank_case, _first_keyword_case
from tillroll.plans.report import upload_months
from tillroll.rules import DEFAULT_RULES, EXPORT_COLUMNS, FILL_COLUMNS, NULL_TOKENS
from tillroll.sources import tables

#: Row numbers that a preview counts together.
PREVIEW_STRETCH = 1024


def journal_label_map(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct journal name with its payment label, app flag and raw row count."""
    raw = tables.export_rows(spark, root)
    j = raw.select(blank_to_null("journal").alias("journal")).filter(F.col("journal").isNotNull())
    counts = j.groupBy("journal").agg(F.count(F.lit(1)).alias("raw_rows"))
    label = payment_label("journal")
    return counts.select("journal", label.alias("payment_label"), is_app_label(label).alias("is_app"), "raw_rows")


def till_branch_map(spark: SparkSession, root: str) -> DataFrame:
    """Every till name with the branch it files under and how many tills share it."""
    raw = tables.export_rows(spark, root)
    tills = (
        raw.select(blank_to_null("pos_name").alias("pos_name"))
        .filter(F.col("pos_name").isNotNull())
        .groupBy("pos_name").agg(F.count(F.lit(1)).alias("header_rows"))
        .withColumn("branch", branch_token("pos_name"))
    )
    per_branch = tills.groupBy("branch").agg(F.count(F.lit(1)).alias("tills_in_branch"))
    return tills.join(per_branch, "branch").select("pos_name", "branch", "header_rows", "tills_in_branch")


def till_day_lines(spark: SparkSession, root: str, pos_name: str = "Harbor Till 1", day: str = "2023-12-01") -> DataFrame:
    """All repaired rows of one till on one day, across exports."""
    rep = base.repaired(spark, root)
    return rep.filter((F.col("pos_name") == pos_name) & F.col("order_ts").startswith(day))


def export_preview(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first n rows of each export in file order, raw.

    Rows are first counted by stretches of row numbers. Only the stretches that
    hold an export's first n rows are sorted, so memory does not grow with the
    exports.
    """
    raw = tables.export_rows(spark, root)
    stretch = F.expr(f"row_no div {PREVIEW_STRETCH}")
    counts = raw.groupBy("export_id", stretch.alias("stretch")).agg(F.count(F.lit(1)).alias("rows"))
    above = F.sum("rows").over(Window.partitionBy("export_id").orderBy("stretch")) - F.col("rows")
    ends = counts.withColumn("above", above).filter(F.col("above") < n).groupBy(F.col("export_id").alias("_export")).agg(
        F.max("stretch").alias("_end")
    )
    # One row per export.
    raw = raw.join(F.broadcast(ends), F.col("export_id").eqNullSafe(F.col("_export")))
    raw = raw.filter(F.col("row_no").isNull() | (stretch <= F.col("_end"))).drop("_export", "_end")
    w = Window.partitionBy("export_id").orderBy("row_no")
    return raw.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= n).drop("_n")


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Blank cells per export and column before the fill, and still blank after it."""
    raw = tables.export_rows(spark, root)
    before = blank_counts(raw)
    marked = mark_rows(raw)
    passed = marked.filter(F.col("reason").isNull() | (F.col("reason") == "nothing_above"))
    wide = passed.groupBy("export_id").agg(
        *[
            (F.count_if(F.col(c).isNull()) if c in FILL_COLUMNS else F.lit(0).cast("bigint")).alias(f"after_fill_{i}")
            for i, c in enumerate(EXPORT_COLUMNS)
        ]
    )
    after = unpivot_counts(wide, ["export_id"], EXPORT_COLUMNS, ["after_fill"])
    return before.join(after, ["export_id", "column_name"], "left").select(
        "export_id", "column_name", "raw_blank", F.coalesce("after_fill", F.lit(0).cast("bigint")).alias("after_fill")
    )


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Every repaired column's type and non-null count per export."""
    rep = base.repaired(spark, root)
    cols = [c for c in REPAIRED_COLUMNS if c not in ("export_id", "row_no")]
    types = {f.name: f.dataType.simpleString().upper() for f in rep.schema.fields}
    wide = rep.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(c).alias(f"non_null_{i}") for i, c in enumerate(cols)],
    )
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"), F.col(f"non_null_{i}").alias("non_null"))
        for i, c in enumerate(cols)
    ]
    return wide.select("export_id", F.inline(F.array(*entries)), "rows")


def sale_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per sale type in each export, most frequent first."""
    counts = base.lines(spark, root).groupBy("export_id", "sale_type").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.partitionBy("export_id").orderBy(F.col("lines").desc(), F.col("sale_type").asc())
    return counts.withColumn("rank", F.row_number().over(w))


def grand_total_discount(spark: SparkSession, root: str) -> DataFrame:
    """Total discount and subtotal of every upload's lines, 0 when it has none."""
    per = base.lines(spark, root).groupBy("export_id").agg(
        F.sum("discount").alias("total_discount"), F.sum("subtotal").alias("total_subtotal")
    )
    return tables.uploads(spark, root).select("export_id").join(per, "export_id", "left").select(
        "export_id",
        F.coalesce("total_discount", F.lit(0).cast("decimal(38,9)")).alias("total_discount"),
        F.coalesce("total_subtotal", F.lit(0).cast("decimal(24,3)")).alias("total_subtotal"),
    )


def section_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each export's daily totals by section; the parts add up to the whole."""
    facts = order_totals(base.lines(spark, root))
    st = F.col("sale_type")
    return facts.groupBy("export_id").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(st == "Product").alias("product_rows"),
        F.count_if(st == "Grooming").alias("grooming_rows"),
        F.count_if(~st.isin("Product", "Grooming")).alias("app_rows"),
    )


def reconcile_totals(raw: DataFrame, order_sums: DataFrame) -> DataFrame:
    """Order candidates whose exported total differs from `order_sums` or cannot be read.

    `order_sums` holds (export_id, order_id, lines_subtotal) over repaired rows.
    """
    heads = raw.select(
        "export_id",
        blank_to_null("order_id").alias("order_id"),
        cleaned_decimal("order_total").alias("order_total"),
    ).filter(F.col("order_id").isNotNull())
    j = heads.join(order_sums, ["export_id", "order_id"], "left").withColumn(
        "difference", F.col("order_total") - F.col("lines_subtotal")
    )
    return j.filter(F.col("difference").isNull() | (F.col("difference") != 0)).select(
        "export_id", "order_id", "order_total", "lines_subtotal", "difference"
    )


def order_total_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose exported total disagrees with the sum of their line subtotals, or cannot be read."""
    sums = base.repaired(spark, root).groupBy("export_id", "order_id").agg(
        F.sum("subtotal").alias("lines_subtotal")
    )
    return reconcile_totals(tables.export_rows(spark, root), sums)


def split_payment_orders(spark: SparkSession, root: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Orders paid with two or more journals, which the report books to one of them."""
    raw = tables.export_rows(spark, root)
    g = order_groups(raw, block_rows=block_rows).filter(F.col("head_row").isNotNull())
    g = g.select("export_id", "head_row", "group_order_id", blank_to_null("journal").alias("journal"))
    per = g.groupBy("export_id", "head_row").agg(
        F.first("group_order_id").alias("order_id"),
        F.array_sort(F.collect_set("journal")).alias("journals"),
    ).filter(F.size("journals") >= 2)
    return per.select(
        "export_id", "order_id", "journals",
        F.size("journals").alias("n_journals"),
        F.array_sort(F.array_distinct(F.transform("journals", lambda j: payment_label(j)))).alias("labels"),
    )


def duplicate_line_detection(spark: SparkSession, root: str, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Line rows that repeat the row just above them exactly (nulls equal).

    Rows are compared within blocks of neighbouring rows, and the first row of
    each block with the last one of the block above. The repair moves its rows
    in the same way, so a job that needs both moves them once.
    """
    blocked = with_fill_blocks(tables.export_rows(spark, root), ["export_id"], "row_no", block_rows)
    rows = blocked.select(BLOCK_COL, "row_no", F.struct("row_no", *EXPORT_COLUMNS).alias("own"))
    above = F.lag("own").over(Window.partitionBy(BLOCK_COL).orderBy("row_no"))
    within = rows.withColumn("above", above).select(BLOCK_COL, "own", "above")
    ends = rows.groupBy(BLOCK_COL).agg(F.min_by("own", "row_no").alias("own"), F.max_by("own", "row_no").alias("last"))
    block_above = Window.partitionBy(F.col(BLOCK_COL)["export_id"]).orderBy(F.col(BLOCK_COL)["number"])
    between = ends.withColumn("above", F.lag("last").over(block_above)).select(BLOCK_COL, "own", "above")
    same = F.col("own.row_no") == F.col("above.row_no") + 1
    for c in EXPORT_COLUMNS:
        same = same & F.col(f"own.{c}").eqNullSafe(F.col(f"above.{c}"))
    return within.unionByName(between).filter(same & F.col("own.product").isNotNull()).select(
        F.col(BLOCK_COL)["export_id"].alias("export_id"), "own.row_no", "own.product", "own.subtotal"
    )


def duplicate_upload_detection(spark: SparkSession, root: str) -> DataFrame:
    """Uploads that repeat an earlier upload's file exactly.

    Exports are grouped by row count and two content hashes; each member is
    then checked row by row against the earliest export of its group, so a
    hash collision can never report a false duplicate. Only rows of exports in
    such a group move; the list of these exports is small and is broadcast.
    """
    raw = tables.export_rows(spark, root)
    up = tables.uploads(spark, root).select("export_id", "uploaded_at")
    fp = row_fingerprints(raw).join(up, "export_id", "left")
    w = Window.partitionBy("rows", "h1", "h2")
    first = F.min(F.struct("uploaded_at", "export_id")).over(w)["export_id"]
    cand = fp.withColumn("first_id", first).filter(F.col("export_id") != F.col("first_id"))
    a = raw.select("export_id", "row_no", *EXPORT_COLUMNS)
    b = raw.select(F.col("export_id").alias("first_id"), "row_no", *[F.col(c).alias(f"_f_{c}") for c in EXPORT_COLUMNS])
    pairs = cand.select("export_id", "first_id", "rows")
    rows_a = a.join(F.broadcast(pairs), "export_id")
    rows_b = b.join(F.broadcast(pairs.select("first_id").distinct()), "first_id", "left_semi")
    matched = rows_a.join(rows_b, ["first_id", "row_no"], "inner")
    same = None
    for c in EXPORT_COLUMNS:
        term = F.col(c).eqNullSafe(F.col(f"_f_{c}"))
        same = term if same is None else same & term
    checked = matched.groupBy("export_id", "first_id", "rows").agg(F.count_if(same).alias("_equal"))
    return checked.filter(F.col("_equal") == F.col("rows")).select(
        "export_id", F.col("first_id").alias("duplicate_of"), "rows"
    )


def overlapping_exports(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of exports that share orders, with counts and containment.

    Orders are first grouped by the set of exports they occur in; pairs are
    generated once per distinct set, weighted by its order count, so an
    order found in many exports does not multiply into pairs per order.
    """
    raw = tables.export_rows(spark, root)
    orders = raw.select("export_id", blank_to_null("order_id").alias("order_id")).filter(
        F.col("order_id").isNotNull()
    ).distinct()
    counts = orders.groupBy("export_id").agg(F.count(F.lit(1)).alias("orders"))
    sets = orders.groupBy("order_id").agg(F.array_sort(F.collect_set("export_id")).alias("exports"))
    sigs = sets.filter(F.size("exports") >= 2).groupBy("exports").agg(F.count(F.lit(1)).alias("n"))
    idx = F.sequence(F.lit(0), F.size("exports") - 1)
    pairs = sigs.select(
        "exports", "n", F.explode(idx).alias("i")
    ).select(
        "n", F.col("exports")[F.col("i")].alias("export_a"),
        F.explode(F.slice("exports", F.col("i") + 2, F.size("exports"))).alias("export_b"),
    )
    shared = pairs.groupBy("export_a", "export_b").agg(F.sum("n").alias("shared"))
    ca = counts.select(F.col("export_id").alias("export_a"), F.col("orders").alias("orders_a"))
    cb = counts.select(F.col("export_id").alias("export_b"), F.col("orders").alias("orders_b"))
    return shared.join(ca, "export_a").join(cb, "export_b").select(
        "export_a", "export_b", "shared", "orders_a", "orders_b",
        (F.col("shared") == F.col("orders_a")).alias("a_within_b"),
    )


def late_orders_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload, the lines dated outside the month picked in the form."""
    lines = base.lines(spark, root)
    months = upload_months(spark, root).withColumn("_first", month_first_day("yearmonth")).withColumn(
        "_last", F.last_day("_first")
    )
    j = lines.join(months, "export_id", "inner")
    d = F.col("date")
    before, after, undated = d < F.col("_first"), d > F.col("_last"), d.isNull()
    outside = before | after | undated
    return j.groupBy("export_id", "yearmonth").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(before).alias("before"),
        F.count_if(after).alias("after"),
        F.count_if(undated).alias("undated"),
        F.sum(F.when(outside, F.col("subtotal")).otherwise(F.lit(0))).cast("decimal(24,3)").alias("amount_outside"),
    )


def unparseable_dates_report(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose order date is present but not a yyyy-MM-dd date."""
    raw = tables.export_rows(spark, root)
    return raw.filter(~is_blank("order_ts") & order_day("order_ts").isNull()).select(
        "export_id", "row_no", "order_id", "order_ts"
    )


def null_token_usage(spark: SparkSession, root: str) -> DataFrame:
    """Cells holding a text token for a missing value, per export, column and token."""
    return token_counts(tables.export_rows(spark, root))


def quantity_truncation_impact(spark: SparkSession, root: str) -> DataFrame:
    """What truncating fractional quantities does to each export."""
    marked = mark_rows(tables.export_rows(spark, root), keep_number_text=True).filter(F.col("reason").isNull())
    raw_qty = F.coalesce(F.col("quantity_text").try_cast("decimal(14,3)"), F.lit(0).cast("decimal(14,3)"))
    m = marked.withColumn("raw_qty", raw_qty)
    return m.groupBy("export_id").agg(
        F.count_if(F.col("quantity_text").rlike(r"\.[0-9]*[1-9]")).alias("fractional_lines"),
        F.sum(F.col("raw_qty") - F.col("quantity")).cast("decimal(24,3)").alias("quantity_lost"),
        F.count_if((F.col("raw_qty") > -1) & (F.col("raw_qty") < 0)).alias("zeroed_returns"),
    )


def export_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """The period each upload really covers, against the month picked in the form."""
    lines = base.lines(spark, root).withColumn("ym", yearmonth("date"))
    per_month = lines.filter(F.col("date").isNotNull()).groupBy("export_id", "ym").agg(
        F.count(F.lit(1)).alias("n")
    )
    main = per_month.groupBy("export_id").agg(
        F.max(F.struct(F.col("n"), F.negative(F.unix_date(F.to_date(F.concat("ym", F.lit("-01")))))))
        .alias("_best"),
        F.array_sort(F.collect_list("ym")).alias("months"),
    ).select(
        "export_id", "months",
        F.date_format(F.date_from_unix_date(-F.col("_best")["col2"]), "yyyy-MM").alias("main_month"),
    )
    span = lines.groupBy("export_id").agg(
        F.min("date").alias("min_date"), F.max("date").alias("max_date"),
        F.count_distinct("date").alias("days"),
    )
    picked = upload_months(spark, root).withColumnRenamed("yearmonth", "picked_month")
    out = span.join(main, "export_id", "left").join(picked, "export_id", "left")
    return out.select(
        "export_id", "min_date", "max_date", "days",
        F.coalesce("months", F.array().cast("array<string>")).alias("months"),
        "main_month", "picked_month",
        F.coalesce(F.col("main_month") == F.col("picked_month"), F.lit(False)).alias("agrees"),
    )


def data_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One line per upload combining every check."""
    up = tables.uploads(spark, root).select("export_id")
    raw = tables.export_rows(spark, root)
    # One repair serves both the quarantine counts and the order reconciliation:
    # per (export, order) it yields the repaired subtotal and the counts by reason.
    per_order = base.marked_rows(spark, root).groupBy("export_id", "order_id").agg(
        F.sum(F.when(F.col("reason").isNull(), F.col("subtotal"))).alias("lines_subtotal"),
        F.count_if(F.col("reason") == "no_subtotal").alias("no_subtotal"),
        F.count_if(F.col("reason") == "bad_number").alias("bad_number"),
        F.count_if(F.col("reason") == "nothing_above").alias("nothing_above"),
    )
    mismatches = reconcile_totals(raw, per_order.filter(F.col("lines_subtotal").isNotNull()).select(
        "export_id", "order_id", "lines_subtotal"
    ))
    parts = [
        raw.groupBy("export_id").agg(F.count(F.lit(1)).alias("raw_rows")),
        per_order.groupBy("export_id").agg(
            F.sum("no_subtotal").alias("no_subtotal"),
            F.sum("bad_number").alias("bad_number"),
            F.sum("nothing_above").alias("nothing_above"),
        ),
        null_token_usage(spark, root).groupBy("export_id").agg(F.sum("cells").alias("token_cells")),
        duplicate_line_detection(spark, root).groupBy("export_id").agg(F.count(F.lit(1)).alias("repeated_rows")),
        unparseable_dates_report(spark, root).groupBy("export_id").agg(F.count(F.lit(1)).alias("bad_dates")),
        mismatches.groupBy("export_id").agg(F.count(F.lit(1)).alias("total_mismatches")),
        duplicate_upload_detection(spark, root).select("export_id", F.lit(True).alias("duplicate_upload")),
    ]
    out = up
    for p in parts:
        out = out.join(p, "export_id", "left")
    counts = ["raw_rows", "no_subtotal", "bad_number", "nothing_above", "token_cells", "repeated_rows",
              "bad_dates", "total_mismatches"]
    return out.select(
        "export_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        F.coalesce("duplicate_upload", F.lit(False)).alias("duplicate_upload"),
    )


# DuckDB statements of the jobs above.
_TOKENS = ", ".join("'" + t + "'" for t in NULL_TOKENS)
_LABEL = (
    f"concat_ws('|', {_first_keyword_case('journal', DEFAULT_RULES.tenders)}, "
    f"{_first_keyword_case('journal', DEFAULT_RULES.channels)})"
)

JOURNAL_LABEL_MAP_SQL = f"""
WITH j AS (SELECT {_blank_case('journal')} FROM pos_export_rows)
SELECT journal, {_LABEL} AS payment_label,
  {_LABEL} NOT IN ('Cash', 'Card', 'Credit|Note') AS is_app, count(*)::BIGINT AS raw_rows
FROM j WHERE journal IS NOT NULL GROUP BY journal"""

TILL_BRANCH_MAP_SQL = f"""
WITH t AS (SELECT pos_name, count(*) AS header_rows FROM (SELECT {_blank_case('pos_name')} FROM pos_export_rows)
  WHERE pos_name IS NOT NULL GROUP BY pos_name)
SELECT pos_name, split_part(pos_name, ' ', 1) AS branch, header_rows::BIGINT AS header_rows,
  (count(*) OVER (PARTITION BY split_part(pos_name, ' ', 1)))::BIGINT AS tills_in_branch
FROM t"""

TILL_DAY_LINES_SQL = REPAIRED_SQL_CTE + """
SELECT * FROM repaired WHERE pos_name = 'Harbor Till 1' AND starts_with(order_ts, '2023-12-01')"""

EXPORT_PREVIEW_SQL = """
SELECT * EXCLUDE (n) FROM (
  SELECT *, row_number() OVER (PARTITION BY export_id ORDER BY row_no) AS n FROM pos_export_rows)
WHERE n <= 5"""

_COLS = ["order_id", "order_ts", "pos_name", "salesperson", "customer", "status", "order_total", "journal",
         "product", "category", "unit_price", "quantity", "discount_pct", "discount_fixed", "subtotal"]

NULL_COUNTS_SQL = REPAIRED_SQL_CTE + ",\nraw_long AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT export_id, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL OR {c} = '' OR {c} IN ({_TOKENS}))"
    f" AS raw_blank FROM pos_export_rows GROUP BY export_id"
    for c in _COLS
) + "\n),\nafter_long AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT export_id, '{c}' AS column_name, "
    + (f"count(*) FILTER (WHERE {c} IS NULL)" if c in FILL_COLUMNS else "0")
    + " AS after_fill FROM marked WHERE early IS NULL GROUP BY export_id"
    for c in _COLS
) + """
)
SELECT r.export_id, r.column_name, r.raw_blank::BIGINT AS raw_blank, COALESCE(a.after_fill, 0)::BIGINT AS after_fill
FROM raw_long r LEFT JOIN after_long a ON a.export_id = r.export_id AND a.column_name = r.column_name"""

COLUMN_PROFILE_SQL = REPAIRED_SQL_CTE + ",\nprof AS (\n" + "\nUNION ALL\n".join(
    f"  SELECT export_id, '{c}' AS column_name, '{t}' AS data_type, count({c})::BIGINT AS non_null,"
    " count(*)::BIGINT AS rows FROM repaired GROUP BY export_id"
    for c, t in [("order_id", "STRING"), ("order_ts", "STRING"), ("pos_name", "STRING"), ("salesperson", "STRING"),
                 ("customer", "STRING"), ("status", "STRING"), ("journal", "STRING"), ("product", "STRING"),
                 ("category", "STRING"), ("unit_price", "DECIMAL(14,3)"), ("quantity", "INT"),
                 ("discount_pct", "DECIMAL(7,4)"), ("discount_fixed", "DECIMAL(14,3)"), ("subtotal", "DECIMAL(14,3)")]
) + "\n)\nSELECT * FROM prof"

SALE_TYPE_COUNTS_SQL = LINES_SQL_CTE + """
SELECT export_id, sale_type, count(*)::BIGINT AS lines,
  row_number() OVER (PARTITION BY export_id ORDER BY count(*) DESC, sale_type ASC)::INT AS rank
FROM lines GROUP BY export_id, sale_type"""

GRAND_TOTAL_DISCOUNT_SQL = LINES_SQL_CTE + """
SELECT u.export_id, COALESCE(sum(l.discount), 0)::DECIMAL(38,9) AS total_discount,
  COALESCE(sum(l.subtotal), 0)::DECIMAL(24,3) AS total_subtotal
FROM pos_uploads u LEFT JOIN lines l ON l.export_id = u.export_id GROUP BY u.export_id"""

SECTION_ROW_COUNTS_SQL = LINES_SQL_CTE + """,
facts AS (SELECT DISTINCT export_id, date, branch, salesperson, payment_type, sale_type FROM lines
  WHERE branch IS NOT NULL AND salesperson IS NOT NULL)
SELECT export_id, count(*)::BIGINT AS total_rows,
  count(*) FILTER (WHERE sale_type = 'Product')::BIGINT AS product_rows,
  count(*) FILTER (WHERE sale_type = 'Grooming')::BIGINT AS grooming_rows,
  count(*) FILTER (WHERE sale_type NOT IN ('Product', 'Grooming'))::BIGINT AS app_rows
FROM facts GROUP BY export_id"""

ORDER_TOTAL_RECONCILIATION_SQL = REPAIRED_SQL_CTE + """,
heads AS (
  SELECT export_id, order_id,
    CASE WHEN regexp_full_match(replace(order_total, '''', ''), '-?[0-9]+(\\.[0-9]+)?')
      THEN TRY_CAST(replace(order_total, '''', '') AS DECIMAL(14,3)) END AS order_total
  FROM norm WHERE order_id IS NOT NULL
),
sums AS (SELECT export_id, order_id, sum(subtotal) AS lines_subtotal FROM repaired GROUP BY ALL)
SELECT h.export_id, h.order_id, h.order_total, s.lines_subtotal, h.order_total - s.lines_subtotal AS difference
FROM heads h LEFT JOIN sums s ON s.export_id = h.export_id AND s.order_id = h.order_id
WHERE h.order_total IS NULL OR s.lines_subtotal IS NULL OR h.order_total <> s.lines_subtotal"""

SPLIT_PAYMENT_ORDERS_SQL = f"""
WITH n AS (SELECT export_id, row_no, {_blank_case('order_id')}, {_blank_case('journal')} FROM pos_export_rows),
g AS (
  SELECT export_id, journal,
    last_value(CASE WHEN order_id IS NOT NULL THEN row_no END IGNORE NULLS)
      OVER (PARTITION BY export_id ORDER BY row_no) AS head_row,
    last_value(order_id IGNORE NULLS) OVER (PARTITION BY export_id ORDER BY row_no) AS order_id
  FROM n
),
per AS (
  SELECT export_id, head_row, any_value(order_id) AS order_id,
    list_sort(list(DISTINCT journal) FILTER (WHERE journal IS NOT NULL)) AS journals
  FROM g WHERE head_row IS NOT NULL GROUP BY export_id, head_row
)
SELECT export_id, order_id, journals, len(journals)::INT AS n_journals,
  list_sort(list_distinct(list_transform(journals, lambda journal: {_LABEL}))) AS labels
FROM per WHERE len(journals) >= 2"""

DUPLICATE_LINE_DETECTION_SQL = """
SELECT a.export_id, a.row_no, a.product, a.subtotal
FROM pos_export_rows a JOIN pos_export_rows b ON b.export_id = a.export_id AND b.row_no = a.row_no - 1
WHERE a.product IS NOT NULL
""" + "".join(f"  AND a.{c} IS NOT DISTINCT FROM b.{c}\n" for c in _COLS)

DUPLICATE_UPLOAD_DETECTION_SQL = """
WITH sizes AS (SELECT export_id, count(*) AS rows FROM pos_export_rows GROUP BY ALL),
ex AS (SELECT s.export_id, s.rows, u.uploaded_at FROM sizes s LEFT JOIN pos_uploads u USING (export_id)),
pairs AS (
  SELECT a.export_id, b.export_id AS earlier, a.rows, b.uploaded_at AS b_at
  FROM ex a JOIN ex b ON a.rows = b.rows AND (b.uploaded_at < a.uploaded_at
    OR (b.uploaded_at = a.uploaded_at AND b.export_id < a.export_id))
),
equal_rows AS (
  SELECT p.export_id, p.earlier, p.rows, p.b_at, count(*) AS n
  FROM pairs p JOIN pos_export_rows x ON x.export_id = p.export_id
  JOIN pos_export_rows y ON y.export_id = p.earlier AND y.row_no = x.row_no
  WHERE """ + " AND ".join(f"x.{c} IS NOT DISTINCT FROM y.{c}" for c in _COLS) + """
  GROUP BY ALL
)
SELECT export_id, arg_min(earlier, (b_at, earlier)) AS duplicate_of, any_value(rows)::BIGINT AS rows
FROM equal_rows WHERE n = rows GROUP BY export_id"""

OVERLAPPING_EXPORTS_SQL = f"""
WITH o AS (SELECT DISTINCT export_id, order_id FROM (SELECT export_id, {_blank_case('order_id')} FROM pos_export_rows)
  WHERE order_id IS NOT NULL),
c AS (SELECT export_id, count(*) AS orders FROM o GROUP BY ALL)
SELECT a.export_id AS export_a, b.export_id AS export_b, count(*)::BIGINT AS shared,
  any_value(ca.orders)::BIGINT AS orders_a, any_value(cb.orders)::BIGINT AS orders_b,
  count(*) = any_value(ca.orders) AS a_within_b
FROM o a JOIN o b ON a.order_id = b.order_id AND a.export_id < b.export_id
JOIN c ca ON ca.export_id = a.export_id JOIN c cb ON cb.export_id = b.export_id
GROUP BY a.export_id, b.export_id"""

_PICKED = (
    "year_select || '-' || lpad(CAST(list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT',"
    "'NOV','DEC'], month_select) AS VARCHAR), 2, '0')"
)

LATE_ORDERS_REPORT_SQL = LINES_SQL_CTE + f""",
m AS (SELECT export_id, {_PICKED} AS yearmonth FROM pos_uploads),
mm AS (SELECT *, CAST(yearmonth || '-01' AS DATE) AS first_d, last_day(CAST(yearmonth || '-01' AS DATE)) AS last_d FROM m
  WHERE yearmonth IS NOT NULL)
SELECT l.export_id, mm.yearmonth, count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE l.date < mm.first_d)::BIGINT AS before,
  count(*) FILTER (WHERE l.date > mm.last_d)::BIGINT AS after,
  count(*) FILTER (WHERE l.date IS NULL)::BIGINT AS undated,
  COALESCE(sum(l.subtotal) FILTER (WHERE l.date IS NULL OR l.date < mm.first_d OR l.date > mm.last_d), 0)
    AS amount_outside
FROM lines l JOIN mm ON mm.export_id = l.export_id GROUP BY l.export_id, mm.yearmonth"""

UNPARSEABLE_DATES_REPORT_SQL = f"""
SELECT export_id, row_no, order_id, order_ts FROM pos_export_rows
WHERE NOT (order_ts IS NULL OR order_ts = '' OR order_ts IN ({_TOKENS}))
  AND NOT (regexp_full_match(substr(order_ts, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
    AND TRY_CAST(substr(order_ts, 1, 10) AS DATE) IS NOT NULL)"""

NULL_TOKEN_USAGE_SQL = "SELECT export_id, column_name, token, count(*)::BIGINT AS cells FROM (\n" + "\nUNION ALL\n".join(
    f"  SELECT export_id, '{c}' AS column_name, {c} AS token FROM pos_export_rows WHERE {c} IN ({_TOKENS})"
    for c in _COLS
) + "\n) GROUP BY ALL"

QUANTITY_TRUNCATION_IMPACT_SQL = REPAIRED_SQL_CTE + """,
q AS (
  SELECT r.export_id, r.quantity, m.quantity_text,
    COALESCE(TRY_CAST(m.quantity_text AS DECIMAL(14,3)), 0) AS raw_qty
  FROM repaired r JOIN marked m ON m.export_id = r.export_id AND m.row_no = r.row_no
)
SELECT export_id, count(*) FILTER (WHERE regexp_matches(quantity_text, '\\.[0-9]*[1-9]'))::BIGINT AS fractional_lines,
  sum(raw_qty - quantity)::DECIMAL(24,3) AS quantity_lost,
  count(*) FILTER (WHERE raw_qty > -1 AND raw_qty < 0)::BIGINT AS zeroed_returns
FROM q GROUP BY export_id"""

EXPORT_MONTH_COVERAGE_SQL = LINES_SQL_CTE + f""",
pm AS (SELECT export_id, strftime(date, '%Y-%m') AS ym, count(*) AS n FROM lines WHERE date IS NOT NULL GROUP BY ALL),
best AS (SELECT export_id, arg_max(ym, (n, -epoch(CAST(ym || '-01' AS DATE)))) AS main_month,
  list_sort(list(ym)) AS months FROM pm GROUP BY ALL),
span AS (SELECT export_id, min(date) AS min_date, max(date) AS max_date, count(DISTINCT date)::BIGINT AS days
  FROM lines GROUP BY ALL),
picked AS (SELECT export_id, {_PICKED} AS picked_month FROM pos_uploads)
SELECT s.export_id, s.min_date, s.max_date, s.days, COALESCE(b.months, []) AS months, b.main_month,
  p.picked_month, COALESCE(b.main_month = p.picked_month, false) AS agrees
FROM span s LEFT JOIN best b USING (export_id) LEFT JOIN picked p USING (export_id)"""
