"""Column functions for parsing prices and computing discount percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    try_element_at,
    when,
)

from shelfline.functions.text import (
    OPTIONAL_SPACE_PATTERN,
    NUMBER_PATTERN,
    null_to_empty,
)

PERCENTAGE_PATTERN = f"({NUMBER_PATTERN}(?:[.,][0-9]++)?){OPTIONAL_SPACE_PATTERN}%"

# Amounts have at most 18 digits, so multiplying this type by small factors stays exact.
AMOUNT_TYPE = "decimal(18, 0)"

# Prices at or above this are parsing errors, such as a price concatenated with its pack size.
PRICE_OUTLIER_THRESHOLD = 10_000_000


def amount(text: Column) -> Column:
    """Parse the digits before the first 'đ' as integer VND; 0 if there are none or over 18."""
    digits = regexp_replace(substring_index(text, "đ", 1), "[^0-9]+", "")
    valid_digits = regexp_extract(digits, r"\A[0-9]{1,18}\z", 0)
    return coalesce(concat(lit("0"), valid_digits).cast("long"), lit(0))


def list_price(strikethrough: Column, current: Column) -> Column:
    """Return the strikethrough price, or the current price if it is null or zero."""
    return coalesce(nullif(strikethrough, lit(0)), current)


def _format_percent(number: Column) -> Column:
    """Strip redundant zeros from a decimal string and append a percent sign; empty for null."""
    stripped = regexp_replace(
        number, r"\A0+(?=[0-9])|\.0*+\z|(\.[0-9]*[1-9])0*+\z", "$1"
    )
    return null_to_empty(concat(stripped, lit("%")))


def stated_percent(promo_text: Column) -> Column:
    """Extract the last percentage in the text, e.g. '8.5%' from '-08,50%'; empty if none."""
    last_match = try_element_at(
        regexp_extract_all(promo_text, lit(PERCENTAGE_PATTERN), 1), lit(-1)
    )
    return _format_percent(replace(last_match, lit(","), lit(".")))


def implied_percent(price: Column, current: Column) -> Column:
    """Compute the discount between two prices, like '2.12%'; empty unless ``price > current > 0``.

    Rounds half to even at two decimal places using integer arithmetic, because floating point
    rounds ties unreliably and cannot represent 18 digits exactly.
    """
    base_price = price.cast(AMOUNT_TYPE)
    scaled_discount = (price - current).cast(AMOUNT_TYPE) * 20_000
    rounded_half_up = call_function("div", scaled_discount + base_price, base_price * 2)
    tie_correction = (scaled_discount % (base_price * 4) == base_price).cast("int")
    percent = ((rounded_half_up - tie_correction).cast("decimal(5, 0)") / 100).cast(
        "string"
    )
    return _format_percent(when((price > current) & (current > 0), percent))


def promotion_label(
    stated: Column, implied: Column, computes_discount: Column
) -> Column:
    """Return the stated percentage, else the implied one if ``computes_discount``, else empty."""
    return when(stated != "", stated).when(computes_discount, implied).otherwise("")
