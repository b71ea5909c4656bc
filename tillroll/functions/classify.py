"""Column functions that classify an order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.rules import DEFAULT_RULES, Rules

LOYALTY_TYPE = DecimalType(24, 3)
REFUND_TYPE = DecimalType(24, 3)
DISCOUNT_TYPE = DecimalType(38, 9)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_keyword(c: Column | str, keywords: tuple[str, ...]) -> Column:
    """The first keyword, in list order, that the text contains; else null."""
    c = _col(c)
    return F.coalesce(*[F.when(c.contains(k), F.lit(k)) for k in keywords])


def payment_label(journal: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Tender and channel of a journal name joined by '|', e.g. 'Credit|Talabat'.

    Matching is a case-sensitive substring test and list order decides, so
    'Credit Card' is 'Credit' and a name without keywords is ''.
    """
    return F.concat_ws(
        "|", first_keyword(journal, rules.tenders), first_keyword(journal, rules.channels)
    )


def possible_labels(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Every label `payment_label` can produce, in tender-then-channel order.

    A label has at most one tender and one channel, so the set is closed:
    (tenders + 1) * (channels + 1) labels, counting ''.
    """
    out = []
    for t in (*rules.tenders, None):
        for c in (*rules.channels, None):
            out.append("|".join(x for x in (t, c) if x))
    return out


def app_label_set(rules: Rules = DEFAULT_RULES) -> list[str]:
    """Every label that makes an app sale, sorted."""
    return sorted(x for x in possible_labels(rules) if x not in rules.shop_labels)


def is_app_label(label: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """True for labels of app or delivery-channel sales."""
    return ~_col(label).isin(list(rules.shop_labels))


def sale_type(category: Column | str, label: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """'Grooming' for grooming services, 'Product' for shop tenders, else the label."""
    label = _col(label)
    return (
        F.when(_col(category) == rules.grooming_category, F.lit("Grooming"))
        .when(label.isin(list(rules.shop_labels)), F.lit("Product"))
        .otherwise(label)
    )


def section(sale_type_col: Column | str) -> Column:
    """Report section of a sale type: 'product', 'grooming' or 'app'."""
    st = _col(sale_type_col)
    return (
        F.when(st == "Product", F.lit("product"))
        .when(st == "Grooming", F.lit("grooming"))
        .otherwise(F.lit("app"))
    )


def branch_token(pos_name: Column | str) -> Column:
    """Branch of a till: its name up to the first space ('' after a leading space)."""
    return F.substring_index(_col(pos_name), " ", 1)


def order_day(order_ts: Column | str) -> Column:
    """Date of the first 10 characters read as yyyy-MM-dd; null otherwise."""
    return F.try_to_date(F.substring(_col(order_ts), 1, 10), "yyyy-MM-dd")


def is_excluded(product: Column | str, category: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """True for lines that are not sales: gift coupons and bath-club services."""
    p, c = _col(product), _col(category)
    hits = [p.contains(k) for k in rules.excluded_products]
    hits += [c.contains(k) for k in rules.excluded_categories]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def line_adjustments(
    unit_price: Column | str,
    quantity: Column | str,
    product: Column | str,
    category: Column | str,
    discount_pct: Column | str,
    discount_fixed: Column | str,
    rules: Rules = DEFAULT_RULES,
) -> tuple[Column, Column, Column]:
    """Loyalty, discount and refund amounts of one line.

    With a = -price * quantity: a negative price is a loyalty redemption
    (loyalty product in a discount category) or else a discount of a; a
    negative quantity at a non-negative price is a refund of a. The discount
    then adds the percentage and fixed discounts of the line.
    """
    price, qty = _col(unit_price), _col(quantity)
    amount = -(price * qty)
    zero = F.lit(0)
    loyal = _col(product).contains(rules.loyalty_product) & _col(category).contains(rules.loyalty_category)
    loyalty = F.when((price < 0) & loyal, amount).otherwise(zero)
    price_cut = F.when((price < 0) & ~loyal, amount).otherwise(zero)
    refund = F.when((price >= 0) & (qty < 0), amount).otherwise(zero)
    # Multiplying by 0.01 keeps the product an exact decimal(36, 9).
    pct_part = price * qty * _col(discount_pct) * F.lit(0.01).cast(DecimalType(2, 2))
    discount = price_cut.cast(DecimalType(25, 3)) + pct_part + _col(discount_fixed)
    return (
        loyalty.cast(LOYALTY_TYPE),
        discount.cast(DISCOUNT_TYPE),
        refund.cast(REFUND_TYPE),
    )
