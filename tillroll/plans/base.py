"""Shared stages of every job: raw rows to repaired rows, lines and current lines.

Each function takes the Spark session and the folder holding the tables and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.fill import DEFAULT_BLOCK_ROWS
from tillroll.operators.lines import classify_lines, current_lines
from tillroll.operators.repair import mark_rows, repaired_rows
from tillroll.operators.reshape import branch_daily
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources import tables


def marked_rows(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    return mark_rows(tables.export_rows(spark, root), rules, block_rows)


def repaired(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return repaired_rows(marked_rows(spark, root, rules))


def lines(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return classify_lines(repaired(spark, root, rules), rules)


def current(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return current_lines(lines(spark, root, rules), tables.uploads(spark, root))


def daily(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Wide branch-day rows with the app map and the export's label lists."""
    return branch_daily(lines(spark, root, rules))


def _blank_case(col: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in DEFAULT_RULES.null_tokens)
    return f"CASE WHEN {col} IS NULL OR {col} = '' OR {col} IN ({tokens}) THEN NULL ELSE {col} END AS {col}"


def _first_keyword_case(col: str, words: tuple[str, ...]) -> str:
    whens = " ".join(f"WHEN contains({col}, '{w}') THEN '{w}'" for w in words)
    return f"CASE {whens} END"


# DuckDB statement of the repair, written as one window per export over the
# whole export; it is the plain-SQL statement of what the block fill computes.
REPAIRED_SQL_CTE = f"""
WITH norm AS (
  SELECT export_id, row_no,
    {_blank_case('order_id')}, {_blank_case('order_ts')}, {_blank_case('pos_name')},
    {_blank_case('salesperson')}, {_blank_case('customer')}, {_blank_case('status')},
    {_blank_case('order_total')}, {_blank_case('journal')}, {_blank_case('product')},
    {_blank_case('category')}, {_blank_case('unit_price')}, {_blank_case('quantity')},
    {_blank_case('discount_pct')}, {_blank_case('discount_fixed')}, {_blank_case('subtotal')}
  FROM pos_export_rows
),
stripped AS (
  SELECT * REPLACE (
    replace(unit_price, '''', '') AS unit_price, replace(quantity, '''', '') AS quantity,
    replace(discount_pct, '''', '') AS discount_pct, replace(discount_fixed, '''', '') AS discount_fixed,
    replace(subtotal, '''', '') AS subtotal)
  FROM norm
),
checked AS (
  SELECT *,
    CASE WHEN subtotal IS NULL THEN 'no_subtotal'
      WHEN (unit_price IS NOT NULL AND NOT regexp_full_match(unit_price, '-?[0-9]+(\\.[0-9]+)?'))
        OR (quantity IS NOT NULL AND NOT regexp_full_match(quantity, '-?[0-9]+(\\.[0-9]+)?'))
        OR (discount_pct IS NOT NULL AND NOT regexp_full_match(discount_pct, '-?[0-9]+(\\.[0-9]+)?'))
        OR (discount_fixed IS NOT NULL AND NOT regexp_full_match(discount_fixed, '-?[0-9]+(\\.[0-9]+)?'))
        OR (NOT regexp_full_match(subtotal, '-?[0-9]+(\\.[0-9]+)?')) THEN 'bad_number'
    END AS early,
    CASE
      WHEN unit_price IS NOT NULL AND NOT regexp_full_match(unit_price, '-?[0-9]+(\\.[0-9]+)?') THEN 'unit_price'
      WHEN quantity IS NOT NULL AND NOT regexp_full_match(quantity, '-?[0-9]+(\\.[0-9]+)?') THEN 'quantity'
      WHEN discount_pct IS NOT NULL AND NOT regexp_full_match(discount_pct, '-?[0-9]+(\\.[0-9]+)?') THEN 'discount_pct'
      WHEN discount_fixed IS NOT NULL AND NOT regexp_full_match(discount_fixed, '-?[0-9]+(\\.[0-9]+)?') THEN 'discount_fixed'
      WHEN NOT regexp_full_match(subtotal, '-?[0-9]+(\\.[0-9]+)?') THEN 'subtotal'
    END AS bad_field
  FROM stripped
),
filled AS (
  SELECT export_id, row_no, early, bad_field, order_total,
    unit_price AS unit_price_text, quantity AS quantity_text, discount_pct AS discount_pct_text,
    discount_fixed AS discount_fixed_text, subtotal AS subtotal_text,
    last_value(CASE WHEN early IS NULL THEN order_id END IGNORE NULLS) OVER w AS order_id,
    last_value(CASE WHEN early IS NULL THEN order_ts END IGNORE NULLS) OVER w AS order_ts,
    last_value(CASE WHEN early IS NULL THEN pos_name END IGNORE NULLS) OVER w AS pos_name,
    last_value(CASE WHEN early IS NULL THEN salesperson END IGNORE NULLS) OVER w AS salesperson,
    last_value(CASE WHEN early IS NULL THEN customer END IGNORE NULLS) OVER w AS customer,
    last_value(CASE WHEN early IS NULL THEN status END IGNORE NULLS) OVER w AS status,
    last_value(CASE WHEN early IS NULL THEN journal END IGNORE NULLS) OVER w AS journal,
    last_value(CASE WHEN early IS NULL THEN product END IGNORE NULLS) OVER w AS product,
    last_value(CASE WHEN early IS NULL THEN category END IGNORE NULLS) OVER w AS category
  FROM checked
  WINDOW w AS (PARTITION BY export_id ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
marked AS (
  SELECT *,
    COALESCE(early, CASE WHEN product IS NULL OR category IS NULL OR order_ts IS NULL OR journal IS NULL
      THEN 'nothing_above' END) AS reason,
    CASE WHEN early = 'bad_number' THEN bad_field WHEN early IS NULL THEN
      CASE WHEN product IS NULL THEN 'product' WHEN category IS NULL THEN 'category'
        WHEN order_ts IS NULL THEN 'order_ts' WHEN journal IS NULL THEN 'journal' END
    END AS field
  FROM filled
),
repaired AS (
  SELECT export_id, row_no, order_id, order_ts, pos_name, salesperson, customer, status, journal,
    product, category,
    COALESCE(TRY_CAST(unit_price_text AS DECIMAL(14,3)), 0::DECIMAL(14,3)) AS unit_price,
    COALESCE(TRY_CAST(regexp_extract(quantity_text, '^(-?[0-9]+)', 1) AS INTEGER), 0) AS quantity,
    COALESCE(TRY_CAST(discount_pct_text AS DECIMAL(7,4)), 0::DECIMAL(7,4)) AS discount_pct,
    COALESCE(TRY_CAST(discount_fixed_text AS DECIMAL(14,3)), 0::DECIMAL(14,3)) AS discount_fixed,
    TRY_CAST(subtotal_text AS DECIMAL(14,3)) AS subtotal
  FROM marked WHERE reason IS NULL
)"""

LINES_SQL_CTE = REPAIRED_SQL_CTE + f""",
labelled AS (
  SELECT *,
    concat_ws('|', {_first_keyword_case('journal', DEFAULT_RULES.tenders)},
      {_first_keyword_case('journal', DEFAULT_RULES.channels)}) AS payment_type,
    (unit_price < 0 AND contains(product, 'Loyalty') AND contains(category, 'Discount')) AS is_loyal
  FROM repaired
  WHERE NOT contains(product, 'Gift-Coupon') AND NOT contains(category, 'Service-Bathclub')
),
lines AS (
  SELECT export_id, row_no, order_id, order_ts, customer, status,
    split_part(pos_name, ' ', 1) AS branch,
    CASE WHEN regexp_full_match(substr(order_ts, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
      THEN TRY_CAST(substr(order_ts, 1, 10) AS DATE) END AS date,
    salesperson, payment_type,
    CASE WHEN category = 'Grooming Service' THEN 'Grooming'
      WHEN payment_type IN ('Cash', 'Card', 'Credit|Note') THEN 'Product' ELSE payment_type END AS sale_type,
    product, category, unit_price, quantity, subtotal,
    CAST(CASE WHEN is_loyal THEN -(unit_price * quantity) ELSE 0 END AS DECIMAL(24,3)) AS loyalty,
    CAST(CASE WHEN unit_price < 0 AND NOT is_loyal THEN -(unit_price * quantity) ELSE 0 END
      + unit_price * quantity * discount_pct * 0.01 + discount_fixed AS DECIMAL(38,9)) AS discount,
    CAST(CASE WHEN unit_price >= 0 AND quantity < 0 THEN -(unit_price * quantity) ELSE 0 END AS DECIMAL(24,3)) AS refund
  FROM labelled
)"""

CURRENT_SQL_CTE = LINES_SQL_CTE + """,
order_exports AS (
  SELECT DISTINCT l.order_id, l.export_id, u.uploaded_at
  FROM lines l LEFT JOIN pos_uploads u ON u.export_id = l.export_id
  WHERE l.order_id IS NOT NULL
),
owners AS (
  SELECT order_id, export_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
      ORDER BY uploaded_at DESC NULLS LAST, export_id DESC) AS rn FROM order_exports)
  WHERE rn = 1
),
current_lines AS (
  SELECT l.* FROM lines l JOIN owners o ON o.order_id = l.order_id AND o.export_id = l.export_id
)"""
