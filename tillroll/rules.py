"""Business rules of the daily sales report, as configuration.

Every keyword list below is part of how a point-of-sale export is read and
classified; changing one changes report results, so they live in one frozen
object that callers may replace.
"""

from __future__ import annotations

from dataclasses import dataclass

# The 15 fields of a point-of-sale order export, in export order, keyed by
# the header text the till system writes and mapped to our column names.
EXPORT_HEADERS: dict[str, str] = {
    "External ID": "order_id",
    "Order Date": "order_ts",
    "Point of Sale Name": "pos_name",
    "Salesperson/Name": "salesperson",
    "Customer/Name": "customer",
    "Status": "status",
    "Total": "order_total",
    "Payments/Journal/Journal Name": "journal",
    "Order Lines/Product/Name": "product",
    "Order Lines/Product/Product Category": "category",
    "Order Lines/Unit Price": "unit_price",
    "Order Lines/Quantity": "quantity",
    "Order Lines/Discount (%)": "discount_pct",
    "Order Lines/Discount Fixed": "discount_fixed",
    "Order Lines/Subtotal": "subtotal",
}

EXPORT_COLUMNS: tuple[str, ...] = tuple(EXPORT_HEADERS.values())

# Fields that a blank cell inherits from the row above.
FILL_COLUMNS: tuple[str, ...] = (
    "order_id", "order_ts", "pos_name", "salesperson", "customer", "status",
    "journal", "product", "category",
)

# Line number fields; a blank one means 0.
NUMBER_COLUMNS: tuple[str, ...] = (
    "unit_price", "quantity", "discount_pct", "discount_fixed", "subtotal",
)

# Fields a line cannot do without once the fill has run.
REQUIRED_COLUMNS: tuple[str, ...] = ("product", "category", "order_ts", "journal")

# Cell texts that pandas' CSV reader treats as missing values.
NULL_TOKENS: tuple[str, ...] = (
    "N/A", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "NA", "<NA>",
    "#NA", "#N/A", "#N/A N/A", "n/a", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Month names of the upload form, January first.
MONTH_NAMES: tuple[str, ...] = (
    "JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC",
)


@dataclass(frozen=True)
class Rules:
    """Keyword rules; the defaults are those of the daily sales report."""

    # Tender keywords, tried in this order; the first one contained wins.
    tenders: tuple[str, ...] = ("Credit", "Cash", "Card")
    # Channel keywords, tried in this order; the first one contained wins.
    channels: tuple[str, ...] = (
        "Talabat", "Insta", "Carriage", "Baqalaat", "BEC", "Jebly", "PKG",
        "HOMIEZ", "Note", "Henlo", "Feehla", "Dalooni",
    )
    # Payment labels of sales made in the shop; every other label is an app sale.
    shop_labels: tuple[str, ...] = ("Cash", "Card", "Credit|Note")
    # Category that marks a grooming service, compared exactly.
    grooming_category: str = "Grooming Service"
    # Lines whose product contains one of these are not sales.
    excluded_products: tuple[str, ...] = ("Gift-Coupon",)
    # Lines whose category contains one of these are not sales.
    excluded_categories: tuple[str, ...] = ("Service-Bathclub",)
    # A negative-price line is a loyalty redemption when its product contains
    # the first text and its category the second; otherwise it is a discount.
    loyalty_product: str = "Loyalty"
    loyalty_category: str = "Discount"
    null_tokens: tuple[str, ...] = NULL_TOKENS


DEFAULT_RULES = Rules()
