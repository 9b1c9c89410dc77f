"""Price calculations shared by training and scoring. Null inputs produce null."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

MAX_DISCOUNT = 95


def discount_percentage(list_price: str, selling_price: str) -> Column:
    """Compute the discount percentage, clamped to [0, `MAX_DISCOUNT`]; null if both prices are 0."""
    return expr(f"""CASE
            WHEN {list_price} != 0 AND {selling_price} IS NOT NULL THEN least(
                greatest(({list_price} - {selling_price}) / {list_price} * 100, 0), {MAX_DISCOUNT})
            WHEN {list_price} = 0 AND {selling_price} > 0 THEN 0
            WHEN {list_price} = 0 AND {selling_price} < 0 THEN {MAX_DISCOUNT}
        END""")


def log_price(list_price: str) -> Column:
    """Compute ln(1 + price) to reduce right skew; null for prices at or below -1."""
    return expr(f"log1p({list_price})")


def price_discount_ratio(list_price: str, discount: str) -> Column:
    """Compute list price / (discount + 1). The offset avoids division by zero at a 0% discount."""
    return expr(f"{list_price} / ({discount} + 1)")


def formula_price(list_price: str, discount: str) -> Column:
    """Apply the discount percentage to the list price, giving a model-free baseline."""
    return expr(f"{list_price} * (1 - {discount} / 100)")
