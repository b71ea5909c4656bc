"""Sales analytics over current lines: one version of every order across uploads.

Every job takes (spark, root) and returns a lazy DataFrame. Amount sums keep
Spark's decimal sum types, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_weekday, month_days, week_start, yearmonth
from tillroll.operators.orders import named_orders, reconstruct_orders
from tillroll.plans import base
from tillroll.plans.base import CURRENT_SQL_CTE
from tillroll.rules import DEFAULT_RULES, Rules
from tillroll.sources import tables

SHOP = list(DEFAULT_RULES.shop_labels)


def _dated(cur: DataFrame) -> DataFrame:
    """Current lines with a date and a branch, plus their yearmonth."""
    return cur.filter(F.col("date").isNotNull() & F.col("branch").isNotNull()).withColumn(
        "yearmonth", yearmonth("date")
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)))


def orders_of(spark: SparkSession, root: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    return reconstruct_orders(base.current(spark, root, rules))


def order_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """One record per current order: when, where, who and what it amounted to."""
    return orders_of(spark, root)


def basket_metrics_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Orders, basket size and average order value per branch and month."""
    o = _dated(orders_of(spark, root))
    return o.groupBy("branch", "yearmonth").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("amount").alias("amount"),
    ).select(
        "branch", "yearmonth", "orders", "lines",
        (F.col("lines") / F.col("orders")).alias("avg_lines"),
        "amount",
        (F.col("amount").cast("double") / F.col("orders")).alias("avg_amount"),
    )


def cancelled_order_share(spark: SparkSession, root: str) -> DataFrame:
    """Orders and money per branch and month belonging to cancelled orders."""
    o = _dated(orders_of(spark, root))
    cancelled = F.col("status") == "Cancelled"
    return o.groupBy("branch", "yearmonth").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(cancelled).alias("cancelled"),
        F.sum(F.when(cancelled, F.col("amount")).otherwise(F.lit(0))).cast("decimal(24,3)").alias("cancelled_amount"),
    ).withColumn("cancelled_share", F.col("cancelled") / F.col("orders"))


def approx_order_value_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per branch and month.

    `percentile_approx` keeps a bounded sketch per group (rank error about
    1/accuracy), so no group is ever sorted or collected whole.
    """
    o = _dated(orders_of(spark, root))
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return o.groupBy("branch", "yearmonth").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "branch", "yearmonth", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def high_value_orders(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k largest orders of every month.

    A row_number filter lets Spark insert a partial per-group limit before
    the shuffle, so only k rows per month and task move.
    """
    o = orders_of(spark, root).filter(F.col("date").isNotNull()).withColumn("yearmonth", yearmonth("date"))
    w = Window.partitionBy("yearmonth").orderBy(F.col("amount").desc(), F.col("order_id").asc())
    return (
        o.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("yearmonth", "rank", "order_id", "branch", "customer", "amount")
    )


def _named(spark: SparkSession, root: str) -> DataFrame:
    return named_orders(orders_of(spark, root), tables.export_rows(spark, root))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One record per named customer: first and last purchase, orders, spend, branches."""
    n = _named(spark, root)
    return n.groupBy("customer_key").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("amount").alias("amount"),
        F.count_distinct("branch").alias("branches"),
    )


def repeat_customer_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of each branch's monthly named customers who had bought before, anywhere."""
    n = _named(spark, root).filter(F.col("branch").isNotNull()).withColumn("yearmonth", yearmonth("date"))
    first = n.groupBy("customer_key").agg(F.min("yearmonth").alias("first_month"))
    visits = n.select("branch", "yearmonth", "customer_key").distinct().join(first, "customer_key")
    return visits.groupBy("branch", "yearmonth").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("first_month") < F.col("yearmonth")).alias("returning"),
    ).withColumn("repeat_rate", F.col("returning") / F.col("customers"))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly retention of named customers grouped by the month of their first purchase."""
    n = _named(spark, root).select("customer_key", F.trunc("date", "month").alias("month"))
    active = n.distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    last_month = orders_of(spark, root).filter(F.col("date").isNotNull()).agg(
        F.max(F.trunc("date", "month"))
    ).scalar()
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    grid = sizes.select(
        "cohort_month", "cohort_size",
        F.explode(
            F.sequence(F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))
        ).alias("months_since"),
    )
    act = (
        active.join(cohorts, "customer_key")
        .select(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
            "customer_key",
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    return grid.join(act, ["cohort_month", "months_since"], "left").select(
        F.date_format("cohort_month", "yyyy-MM").alias("cohort"),
        "months_since", "cohort_size",
        F.coalesce("active", F.lit(0)).alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("cohort_size")).alias("retention"),
    )


def salesperson_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Daily takings per salesperson and branch, across uploads without double counting."""
    cur = _dated(base.current(spark, root)).filter(F.col("salesperson").isNotNull())
    return cur.groupBy("date", "branch", "salesperson").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("subtotal").alias("amount"),
        F.sum("discount").alias("discount"),
        F.sum("refund").alias("refund"),
    )


def tender_mix_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Share of cash, card and credit-note payment in each branch's product sales per month."""
    cur = _dated(base.current(spark, root)).filter(F.col("sale_type") == "Product")
    pt = F.col("payment_type")
    agg = cur.groupBy("branch", "yearmonth").agg(
        _sum_if(pt == "Cash", "subtotal").cast("decimal(24,3)").alias("cash"),
        _sum_if(pt == "Card", "subtotal").cast("decimal(24,3)").alias("card"),
        _sum_if(pt == "Credit|Note", "subtotal").cast("decimal(24,3)").alias("credit_note"),
        F.sum("subtotal").alias("product_total"),
    )
    return agg.select(
        "branch", "yearmonth", "cash", "card", "credit_note", "product_total",
        _ratio(F.col("cash"), F.col("product_total")).alias("cash_share"),
        _ratio(F.col("card"), F.col("product_total")).alias("card_share"),
        _ratio(F.col("credit_note"), F.col("product_total")).alias("credit_note_share"),
    )


def _app_lines(cur: DataFrame) -> DataFrame:
    return cur.filter(~F.col("sale_type").isin("Product", "Grooming"))


def app_channel_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly sales per app channel and branch, for settling with each channel."""
    cur = _app_lines(_dated(base.current(spark, root)))
    return cur.groupBy(week_start("date").alias("week_start"), "branch", "payment_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("subtotal").alias("amount"),
        F.sum("refund").alias("refund"),
    )


def app_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily share of app-channel sales in each branch's total sales."""
    cur = _dated(base.current(spark, root))
    is_app = ~F.col("sale_type").isin("Product", "Grooming")
    agg = cur.groupBy("branch", "date").agg(
        F.sum("subtotal").alias("total"),
        _sum_if(is_app, "subtotal").cast("decimal(24,3)").alias("app_total"),
    )
    return agg.withColumn("app_share", _ratio(F.col("app_total"), F.col("total")))


def _grooming(cur: DataFrame) -> DataFrame:
    return _dated(cur).filter(F.col("sale_type") == "Grooming")


def grooming_services_daily(spark: SparkSession, root: str) -> DataFrame:
    """Grooming services performed and earned per branch, day and service."""
    g = _grooming(base.current(spark, root))
    return g.groupBy("branch", "date", "product").agg(
        F.sum(F.col("quantity").cast("bigint")).alias("services"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("subtotal").alias("amount"),
        _sum_if(~F.col("payment_type").isin(SHOP), "subtotal").cast("decimal(24,3)").alias("paid_by_app"),
    )


def grooming_paid_via_app(spark: SparkSession, root: str) -> DataFrame:
    """Grooming sales paid through app channels, which no printed tender column shows."""
    g = _grooming(base.current(spark, root))
    in_tenders = F.col("payment_type").isin(SHOP)
    agg = g.groupBy("branch", "yearmonth").agg(
        F.sum("subtotal").alias("grooming_total"),
        _sum_if(in_tenders, "subtotal").cast("decimal(24,3)").alias("in_tenders"),
        F.count_if(~in_tenders).alias("app_lines"),
    )
    return agg.select(
        "branch", "yearmonth", "grooming_total", "in_tenders",
        (F.col("grooming_total") - F.col("in_tenders")).cast("decimal(24,3)").alias("unprinted"),
        "app_lines",
    )


def refund_rate_by_salesperson(spark: SparkSession, root: str) -> DataFrame:
    """Refunds by each salesperson per month against their sales."""
    cur = _dated(base.current(spark, root)).filter(F.col("salesperson").isNotNull())
    agg = cur.groupBy("branch", "salesperson", "yearmonth").agg(
        _sum_if(F.col("quantity") > 0, "subtotal").cast("decimal(24,3)").alias("gross"),
        F.sum("refund").alias("refund"),
        F.count_if(F.col("quantity") < 0).alias("refund_lines"),
    )
    return agg.withColumn("refund_rate", _ratio(F.col("refund"), F.col("gross")))


def refunds_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Which products come back, how many and for how much, per month."""
    cur = base.current(spark, root).filter(F.col("date").isNotNull() & (F.col("quantity") < 0))
    return cur.groupBy("product", yearmonth("date").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("refund_lines"),
        F.sum((-F.col("quantity")).cast("bigint")).alias("returned_qty"),
        F.sum("refund").alias("refund_amount"),
    )


def discount_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Discount given per category and month, relative to sales before discount."""
    cur = base.current(spark, root).filter(F.col("date").isNotNull())
    agg = cur.groupBy("category", yearmonth("date").alias("yearmonth")).agg(
        F.sum("subtotal").alias("subtotal"), F.sum("discount").alias("discount")
    )
    return agg.withColumn(
        "discount_rate", _ratio(F.col("discount"), F.col("subtotal") + F.col("discount"))
    )


def category_group(category: Column) -> Column:
    """Top-level category: 'All / Food / Dry' gives 'Food'; other paths stay whole."""
    rest = category.substr(F.lit(7), F.length(category))
    return F.when(category.startswith("All / "), F.substring_index(rest, " / ", 1)).otherwise(category)


def category_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per top-level product category."""
    cur = base.current(spark, root).filter(F.col("date").isNotNull())
    return cur.groupBy(category_group(F.col("category")).alias("category_group"), yearmonth("date").alias("yearmonth")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.sum("subtotal").alias("amount"),
        F.sum("discount").alias("discount"),
    )


def loyalty_redemptions_daily(spark: SparkSession, root: str) -> DataFrame:
    """Loyalty rewards redeemed per branch and day."""
    cur = _dated(base.current(spark, root)).filter(F.col("loyalty") != 0)
    return cur.groupBy("branch", "date").agg(
        F.count(F.lit(1)).alias("loyalty_lines"),
        F.sum("loyalty").alias("loyalty"),
        F.count_distinct("order_id").alias("orders"),
    )


def top_products_per_branch_month(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Best-selling products by amount in each branch and month."""
    cur = _dated(base.current(spark, root))
    per = cur.groupBy("branch", "yearmonth", "product").agg(
        F.sum("subtotal").alias("amount"),
        F.sum(F.col("quantity").cast("bigint")).alias("quantity"),
        F.count(F.lit(1)).alias("lines"),
    )
    w = Window.partitionBy("branch", "yearmonth").orderBy(F.col("amount").desc(), F.col("product").asc())
    return (
        per.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("branch", "yearmonth", "rank", "product", "amount", "quantity", "lines")
    )


def hourly_sales_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Sales by branch, weekday and hour of day, for staffing."""
    cur = base.current(spark, root).filter(F.col("branch").isNotNull())
    ts = F.col("order_ts").try_cast("timestamp_ntz")
    ok = F.col("order_ts").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$") & ts.isNotNull()
    timed = cur.filter(ok).withColumn("_ts", ts)
    return timed.groupBy(
        "branch", iso_weekday(F.to_date("_ts")).alias("weekday"), F.hour("_ts").alias("hour")
    ).agg(F.count_distinct("order_id").alias("orders"), F.sum("subtotal").alias("amount"))


def _branch_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily amounts per branch over current dated lines."""
    return _dated(base.current(spark, root)).groupBy("branch", "date").agg(
        F.sum("subtotal").alias("day_amount")
    )


def weekday_seasonality(spark: SparkSession, root: str) -> DataFrame:
    """Average daily sales of each branch by day of week."""
    d = _branch_days(spark, root)
    agg = d.groupBy("branch", iso_weekday("date").alias("weekday")).agg(
        F.count(F.lit(1)).alias("days"), F.sum("day_amount").alias("amount")
    )
    return agg.withColumn("avg_daily", F.col("amount").cast("double") / F.col("days"))


def _monthly(spark: SparkSession, root: str) -> DataFrame:
    return _dated(base.current(spark, root)).groupBy("branch", "yearmonth").agg(
        F.sum("subtotal").alias("amount")
    )


def branch_ranking_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Branches ranked by monthly sales (ties share a rank)."""
    m = _monthly(spark, root)
    w = Window.partitionBy("yearmonth").orderBy(F.col("amount").desc())
    return m.select(
        "yearmonth", "branch", "amount",
        F.rank().over(w).alias("rank"),
        F.count(F.lit(1)).over(Window.partitionBy("yearmonth")).alias("branches"),
    )


def salesperson_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople ranked within each branch by monthly sales."""
    cur = _dated(base.current(spark, root)).filter(F.col("salesperson").isNotNull())
    per = cur.groupBy("branch", "yearmonth", "salesperson").agg(
        F.sum("subtotal").alias("amount"), F.count_distinct("order_id").alias("orders")
    )
    w = Window.partitionBy("branch", "yearmonth").orderBy(F.col("amount").desc())
    return per.withColumn("rank", F.rank().over(w))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per branch against the previous calendar month."""
    m = _monthly(spark, root)
    prev = m.select(
        "branch",
        F.date_format(F.add_months(F.to_date(F.concat("yearmonth", F.lit("-01"))), 1), "yyyy-MM").alias("yearmonth"),
        F.col("amount").alias("prev_amount"),
    )
    j = m.join(prev, ["branch", "yearmonth"], "left").withColumn(
        "prev_amount", F.coalesce("prev_amount", F.lit(0).cast("decimal(24,3)"))
    )
    return j.select(
        "branch", "yearmonth", "amount", "prev_amount",
        _ratio(F.col("amount") - F.col("prev_amount"), F.col("prev_amount")).alias("growth"),
    )


def _month_grid(d: DataFrame) -> DataFrame:
    """Every calendar day of every (branch, month) in which the branch has lines."""
    months = d.select("branch", yearmonth("date").alias("yearmonth")).distinct()
    return months.select("branch", "yearmonth", F.explode(month_days("yearmonth")).alias("date"))


def month_to_date_running_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running month-to-date sales per branch for every day of each month it trades."""
    d = _branch_days(spark, root)
    grid = _month_grid(d).join(d, ["branch", "date"], "left").withColumn(
        "day_amount", F.coalesce("day_amount", F.lit(0).cast("decimal(24,3)"))
    )
    w = Window.partitionBy("branch", "yearmonth").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return grid.select(
        "branch", "date", "day_amount", F.sum("day_amount").over(w).cast("decimal(24,3)").alias("mtd_amount")
    )


def rolling_7day_sales(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day sales per branch; days without lines count 0."""
    d = _branch_days(spark, root).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy("branch").orderBy("_day").rangeBetween(-6, 0)
    return d.select(
        "branch", "date", "day_amount",
        F.sum("day_amount").over(w).cast("decimal(24,3)").alias("rolling_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("active_days"),
    )


def zero_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of a trading branch's month on which it recorded no sales at all."""
    d = _branch_days(spark, root)
    return _month_grid(d).join(d, ["branch", "date"], "left_anti").select("branch", "date", "yearmonth")


def cross_branch_salespeople(spark: SparkSession, root: str) -> DataFrame:
    """Salespeople recorded at more than one branch in the same month."""
    cur = _dated(base.current(spark, root)).filter(F.col("salesperson").isNotNull())
    agg = cur.groupBy("salesperson", "yearmonth").agg(
        F.array_sort(F.collect_set("branch")).alias("branches"), F.count(F.lit(1)).alias("lines")
    )
    return agg.withColumn("n_branches", F.size("branches")).filter(F.col("n_branches") >= 2).select(
        "salesperson", "yearmonth", "branches", "n_branches", "lines"
    )


def price_change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every price each product was sold at, with the period it was in use."""
    cur = base.current(spark, root).filter(F.col("date").isNotNull())
    return cur.groupBy("product", "unit_price").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("lines")
    )


# DuckDB statements of the jobs above.
_CUR = CURRENT_SQL_CTE + """,
dated AS (SELECT *, strftime(date, '%Y-%m') AS yearmonth FROM current_lines
          WHERE date IS NOT NULL AND branch IS NOT NULL),
orders AS (
  SELECT order_id,
    arg_min(export_id, row_no) AS export_id, arg_min(order_ts, row_no) AS order_ts,
    arg_min(date, row_no) AS date, arg_min(branch, row_no) AS branch,
    arg_min(salesperson, row_no) AS salesperson, arg_min(customer, row_no) AS customer,
    arg_min(status, row_no) AS status, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS quantity,
    sum(subtotal) AS amount, sum(discount) AS discount, sum(loyalty) AS loyalty, sum(refund) AS refund,
    bool_or(quantity < 0) AS has_refund
  FROM current_lines GROUP BY order_id
),
dated_orders AS (SELECT *, strftime(date, '%Y-%m') AS yearmonth FROM orders
                 WHERE date IS NOT NULL AND branch IS NOT NULL),
header_rows AS (
  SELECT export_id, row_no, order_id, customer FROM norm WHERE order_id IS NOT NULL
),
header_customers AS (
  SELECT export_id, order_id, arg_min(customer, row_no) AS customer FROM header_rows GROUP BY ALL
),
named AS (
  SELECT o.*, lower(trim(regexp_replace(h.customer, '\\s+', ' ', 'g'))) AS customer_key
  FROM orders o JOIN header_customers h ON h.export_id = o.export_id AND h.order_id = o.order_id
  WHERE o.date IS NOT NULL AND h.customer IS NOT NULL
),
branch_days AS (SELECT branch, date, sum(subtotal) AS day_amount FROM dated GROUP BY ALL),
monthly AS (SELECT branch, yearmonth, sum(subtotal) AS amount FROM dated GROUP BY ALL),
month_grid AS (
  SELECT branch, yearmonth, unnest(generate_series(CAST(yearmonth || '-01' AS DATE),
    CAST(last_day(CAST(yearmonth || '-01' AS DATE)) AS DATE), INTERVAL 1 DAY))::DATE AS date
  FROM (SELECT DISTINCT branch, strftime(date, '%Y-%m') AS yearmonth FROM branch_days)
)"""

ORDER_RECONSTRUCTION_SQL = _CUR + "\nSELECT * FROM orders"

BASKET_METRICS_MONTHLY_SQL = _CUR + """
SELECT branch, yearmonth, count(*)::BIGINT AS orders, sum(lines)::BIGINT AS lines,
  sum(lines) / count(*) AS avg_lines, sum(amount) AS amount, CAST(sum(amount) AS DOUBLE) / count(*) AS avg_amount
FROM dated_orders GROUP BY ALL"""

CANCELLED_ORDER_SHARE_SQL = _CUR + """
SELECT branch, yearmonth, count(*)::BIGINT AS orders,
  count(*) FILTER (WHERE status = 'Cancelled')::BIGINT AS cancelled,
  COALESCE(sum(amount) FILTER (WHERE status = 'Cancelled'), 0) AS cancelled_amount,
  count(*) FILTER (WHERE status = 'Cancelled') / count(*) AS cancelled_share
FROM dated_orders GROUP BY ALL"""

HIGH_VALUE_ORDERS_SQL = _CUR + """
SELECT * FROM (
  SELECT strftime(date, '%Y-%m') AS yearmonth,
    row_number() OVER (PARTITION BY strftime(date, '%Y-%m') ORDER BY amount DESC, order_id ASC)::INT AS rank,
    order_id, branch, customer, amount
  FROM orders WHERE date IS NOT NULL)
WHERE rank <= 100"""

CUSTOMER_SUMMARY_SQL = _CUR + """
SELECT customer_key, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS orders,
  sum(amount) AS amount, count(DISTINCT branch)::BIGINT AS branches
FROM named GROUP BY customer_key"""

REPEAT_CUSTOMER_RATE_SQL = _CUR + """,
firsts AS (SELECT customer_key, min(strftime(date, '%Y-%m')) AS first_month FROM named
           WHERE branch IS NOT NULL GROUP BY ALL),
visits AS (SELECT DISTINCT branch, strftime(date, '%Y-%m') AS yearmonth, customer_key FROM named
           WHERE branch IS NOT NULL)
SELECT branch, yearmonth, count(*)::BIGINT AS customers,
  count(*) FILTER (WHERE f.first_month < v.yearmonth)::BIGINT AS returning,
  count(*) FILTER (WHERE f.first_month < v.yearmonth) / count(*) AS repeat_rate
FROM visits v JOIN firsts f USING (customer_key) GROUP BY ALL"""

CUSTOMER_COHORT_RETENTION_SQL = _CUR + """,
act AS (SELECT DISTINCT customer_key, date_trunc('month', date) AS month FROM named),
cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM act GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL),
last_m AS (SELECT max(date_trunc('month', date)) AS last_month FROM orders WHERE date IS NOT NULL),
grid AS (
  SELECT cohort_month, cohort_size,
    unnest(range(0, CAST(date_diff('month', cohort_month, last_month) + 1 AS BIGINT))) AS months_since
  FROM sizes, last_m
),
actives AS (
  SELECT c.cohort_month, date_diff('month', c.cohort_month, a.month) AS months_since, count(*) AS active
  FROM act a JOIN cohorts c USING (customer_key) GROUP BY ALL
)
SELECT strftime(g.cohort_month, '%Y-%m') AS cohort, g.months_since::INT AS months_since,
  g.cohort_size::BIGINT AS cohort_size, COALESCE(a.active, 0)::BIGINT AS active,
  COALESCE(a.active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN actives a ON a.cohort_month = g.cohort_month AND a.months_since = g.months_since"""

SALESPERSON_DAILY_SALES_SQL = _CUR + """
SELECT date, branch, salesperson, count(*)::BIGINT AS lines, count(DISTINCT order_id)::BIGINT AS orders,
  sum(subtotal) AS amount, sum(discount) AS discount, sum(refund) AS refund
FROM dated WHERE salesperson IS NOT NULL GROUP BY ALL"""

TENDER_MIX_MONTHLY_SQL = _CUR + """,
t AS (
  SELECT branch, yearmonth,
    sum(CASE WHEN payment_type = 'Cash' THEN subtotal ELSE 0 END) AS cash,
    sum(CASE WHEN payment_type = 'Card' THEN subtotal ELSE 0 END) AS card,
    sum(CASE WHEN payment_type = 'Credit|Note' THEN subtotal ELSE 0 END) AS credit_note,
    sum(subtotal) AS product_total
  FROM dated WHERE sale_type = 'Product' GROUP BY ALL)
SELECT *, CASE WHEN product_total <> 0 THEN cash::DOUBLE / product_total::DOUBLE END AS cash_share,
  CASE WHEN product_total <> 0 THEN card::DOUBLE / product_total::DOUBLE END AS card_share,
  CASE WHEN product_total <> 0 THEN credit_note::DOUBLE / product_total::DOUBLE END AS credit_note_share
FROM t"""

APP_CHANNEL_WEEKLY_SQL = _CUR + """
SELECT date_trunc('week', date)::DATE AS week_start, branch, payment_type, count(*)::BIGINT AS lines,
  count(DISTINCT order_id)::BIGINT AS orders, sum(subtotal) AS amount, sum(refund) AS refund
FROM dated WHERE sale_type NOT IN ('Product', 'Grooming') GROUP BY ALL"""

APP_SHARE_DAILY_SQL = _CUR + """,
t AS (SELECT branch, date, sum(subtotal) AS total,
  sum(CASE WHEN sale_type NOT IN ('Product', 'Grooming') THEN subtotal ELSE 0 END) AS app_total
  FROM dated GROUP BY ALL)
SELECT *, CASE WHEN total <> 0 THEN app_total::DOUBLE / total::DOUBLE END AS app_share FROM t"""

GROOMING_SERVICES_DAILY_SQL = _CUR + """
SELECT branch, date, product, sum(quantity)::BIGINT AS services, count(*)::BIGINT AS lines,
  sum(subtotal) AS amount,
  sum(CASE WHEN payment_type NOT IN ('Cash', 'Card', 'Credit|Note') THEN subtotal ELSE 0 END) AS paid_by_app
FROM dated WHERE sale_type = 'Grooming' GROUP BY ALL"""

GROOMING_PAID_VIA_APP_SQL = _CUR + """
SELECT branch, yearmonth, sum(subtotal) AS grooming_total,
  sum(CASE WHEN payment_type IN ('Cash', 'Card', 'Credit|Note') THEN subtotal ELSE 0 END) AS in_tenders,
  sum(subtotal) - sum(CASE WHEN payment_type IN ('Cash', 'Card', 'Credit|Note') THEN subtotal ELSE 0 END) AS unprinted,
  count(*) FILTER (WHERE payment_type NOT IN ('Cash', 'Card', 'Credit|Note'))::BIGINT AS app_lines
FROM dated WHERE sale_type = 'Grooming' GROUP BY ALL"""

REFUND_RATE_BY_SALESPERSON_SQL = _CUR + """,
t AS (SELECT branch, salesperson, yearmonth,
  sum(CASE WHEN quantity > 0 THEN subtotal ELSE 0 END) AS gross, sum(refund) AS refund,
  count(*) FILTER (WHERE quantity < 0)::BIGINT AS refund_lines
  FROM dated WHERE salesperson IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN gross <> 0 THEN refund::DOUBLE / gross::DOUBLE END AS refund_rate FROM t"""

REFUNDS_BY_PRODUCT_SQL = _CUR + """
SELECT product, strftime(date, '%Y-%m') AS yearmonth, count(*)::BIGINT AS refund_lines,
  sum(-quantity)::BIGINT AS returned_qty, sum(refund) AS refund_amount
FROM current_lines WHERE date IS NOT NULL AND quantity < 0 GROUP BY ALL"""

DISCOUNT_RATE_BY_CATEGORY_SQL = _CUR + """,
t AS (SELECT category, strftime(date, '%Y-%m') AS yearmonth, sum(subtotal) AS subtotal, sum(discount) AS discount
  FROM current_lines WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN subtotal + discount <> 0 THEN discount::DOUBLE / (subtotal + discount)::DOUBLE END
  AS discount_rate FROM t"""

CATEGORY_SALES_MONTHLY_SQL = _CUR + """
SELECT CASE WHEN starts_with(category, 'All / ') THEN split_part(substr(category, 7), ' / ', 1)
    ELSE category END AS category_group,
  strftime(date, '%Y-%m') AS yearmonth, count(*)::BIGINT AS lines, sum(quantity)::BIGINT AS quantity,
  sum(subtotal) AS amount, sum(discount) AS discount
FROM current_lines WHERE date IS NOT NULL GROUP BY ALL"""

LOYALTY_REDEMPTIONS_DAILY_SQL = _CUR + """
SELECT branch, date, count(*)::BIGINT AS loyalty_lines, sum(loyalty) AS loyalty,
  count(DISTINCT order_id)::BIGINT AS orders
FROM dated WHERE loyalty <> 0 GROUP BY ALL"""

TOP_PRODUCTS_PER_BRANCH_MONTH_SQL = _CUR + """
SELECT * FROM (
  SELECT branch, yearmonth,
    row_number() OVER (PARTITION BY branch, yearmonth ORDER BY sum(subtotal) DESC, product ASC)::INT AS rank,
    product, sum(subtotal) AS amount, sum(quantity)::BIGINT AS quantity, count(*)::BIGINT AS lines
  FROM dated GROUP BY branch, yearmonth, product)
WHERE rank <= 10"""

HOURLY_SALES_HEATMAP_SQL = _CUR + """,
t AS (SELECT *, try_strptime(order_ts, '%Y-%m-%d %H:%M:%S') AS ts FROM current_lines
  WHERE branch IS NOT NULL AND regexp_full_match(order_ts, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT branch, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(DISTINCT order_id)::BIGINT AS orders,
  sum(subtotal) AS amount
FROM t WHERE ts IS NOT NULL GROUP BY ALL"""

WEEKDAY_SEASONALITY_SQL = _CUR + """
SELECT branch, isodow(date)::INT AS weekday, count(*)::BIGINT AS days, sum(day_amount) AS amount,
  sum(day_amount)::DOUBLE / count(*) AS avg_daily
FROM branch_days GROUP BY ALL"""

BRANCH_RANKING_MONTHLY_SQL = _CUR + """
SELECT yearmonth, branch, amount, rank() OVER (PARTITION BY yearmonth ORDER BY amount DESC)::INT AS rank,
  count(*) OVER (PARTITION BY yearmonth)::BIGINT AS branches
FROM monthly"""

SALESPERSON_LEADERBOARD_SQL = _CUR + """
SELECT *, rank() OVER (PARTITION BY branch, yearmonth ORDER BY amount DESC)::INT AS rank FROM (
  SELECT branch, yearmonth, salesperson, sum(subtotal) AS amount, count(DISTINCT order_id)::BIGINT AS orders
  FROM dated WHERE salesperson IS NOT NULL GROUP BY ALL)"""

MONTH_OVER_MONTH_GROWTH_SQL = _CUR + """
SELECT m.branch, m.yearmonth, m.amount, COALESCE(p.amount, 0) AS prev_amount,
  CASE WHEN COALESCE(p.amount, 0) <> 0 THEN (m.amount - p.amount)::DOUBLE / p.amount::DOUBLE END AS growth
FROM monthly m LEFT JOIN monthly p ON p.branch = m.branch
  AND p.yearmonth = strftime(CAST(m.yearmonth || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')"""

MONTH_TO_DATE_RUNNING_TOTALS_SQL = _CUR + """
SELECT g.branch, g.date, COALESCE(d.day_amount, 0) AS day_amount,
  sum(COALESCE(d.day_amount, 0)) OVER (PARTITION BY g.branch, g.yearmonth ORDER BY g.date) AS mtd_amount
FROM month_grid g LEFT JOIN branch_days d ON d.branch = g.branch AND d.date = g.date"""

ROLLING_7DAY_SALES_SQL = _CUR + """
SELECT a.branch, a.date, a.day_amount, sum(b.day_amount) AS rolling_7d, count(*)::INT AS active_days
FROM branch_days a JOIN branch_days b ON b.branch = a.branch AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.branch, a.date, a.day_amount"""

ZERO_SALES_DAYS_SQL = _CUR + """
SELECT g.branch, g.date, g.yearmonth FROM month_grid g
WHERE NOT EXISTS (SELECT 1 FROM branch_days d WHERE d.branch = g.branch AND d.date = g.date)"""

CROSS_BRANCH_SALESPEOPLE_SQL = _CUR + """
SELECT salesperson, yearmonth, list_sort(list(DISTINCT branch)) AS branches,
  count(DISTINCT branch)::INT AS n_branches, count(*)::BIGINT AS lines
FROM dated WHERE salesperson IS NOT NULL GROUP BY ALL HAVING count(DISTINCT branch) >= 2"""

PRICE_CHANGE_HISTORY_SQL = _CUR + """
SELECT product, unit_price, min(date) AS first_date, max(date) AS last_date, count(*)::BIGINT AS lines
FROM current_lines WHERE date IS NOT NULL GROUP BY ALL"""
