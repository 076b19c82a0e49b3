"""Convert scraped text to typed catalog records without dropping rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, rint, struct

from siftwell.functions.numbers import convert_currency
from siftwell.functions.text import contains_any, map_values, parse_amount
from siftwell.operators.missing import fill_missing, compute_medians

# Fixed exchange rate and the source formats for ratings, prices and availability. U+00C2 in
# PRICE_SYMBOLS is mojibake from a pound sign decoded with the wrong charset.
GBP_TO_INR = 105.50
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}
PRICE_SYMBOLS = "£Â"
IN_STOCK = "in stock"

TYPED_COLUMNS = {
    "title": "title",
    "price": "price_gbp",
    "star_rating": "rating",
    "availability": "in_stock",
    "category": "category",
}


def _parse_numeric_fields() -> dict[str, Column]:
    return {
        "price_gbp": parse_amount(col("price"), PRICE_SYMBOLS),
        "rating": map_values(col("star_rating"), RATING_WORDS).cast("long"),
    }


def parse_fields(raw_df: DataFrame) -> DataFrame:
    """Add ``price_gbp``, ``rating`` and ``in_stock``. Unparseable prices and ratings become null."""
    return raw_df.withColumns(
        {
            **_parse_numeric_fields(),
            "in_stock": contains_any(col("availability"), [IN_STOCK]),
        }
    )


@dataclass(frozen=True)
class Cleaning:
    """Parsed records and the medians used to impute their missing values."""

    parsed: DataFrame
    fills: dict[str, float | None]

    @classmethod
    def of(cls, raw_df: DataFrame) -> Cleaning:
        """Parse scraped records and compute the median price and rating."""
        # The raw values have low cardinality, so pre-aggregate to parse each distinct pair once for the medians.
        value_counts = (
            raw_df.groupBy("price", "star_rating")
            .count()
            .withColumns(_parse_numeric_fields())
        )
        return cls(
            parse_fields(raw_df),
            compute_medians(value_counts, ["price_gbp", "rating"], copies="count"),
        )

    def records(self, rate: float = GBP_TO_INR) -> DataFrame:
        """Return all records with missing values imputed and ``price_inr`` added, keeping the raw columns."""
        return fill_missing(self.parsed, self.fills).withColumns(
            {
                "rating": rint("rating").cast("long"),
                "price_inr": convert_currency(col("price_gbp"), rate),
            }
        )

    def report(self) -> DataFrame:
        """Return each raw field's null counts before and after cleaning, imputed count and median used."""
        field_stats = []
        for raw_col, typed_col in TYPED_COLUMNS.items():
            fill_value = self.fills.get(typed_col)
            null_count = count_if(col(typed_col).isNull())
            zero = lit(0).cast("long")
            field_stats.append(
                struct(
                    lit(raw_col).alias("field_name"),
                    count("*").alias("total_rows"),
                    count_if(col(raw_col).isNull()).alias("raw_missing"),
                    (zero if fill_value is None else null_count).alias("imputed"),
                    lit(fill_value).cast("double").alias("fill_value"),
                    (null_count if fill_value is None else zero).alias("clean_missing"),
                )
            )
        return self.parsed.agg(array(*field_stats).alias("fields")).select(
            inline("fields")
        )
