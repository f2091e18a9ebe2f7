"""Publishing each day's closing prices, and republishing the days that late cards change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr

from shelfline.functions.dates import ON_TIME
from shelfline.operators.arrivals import IncrementalSource
from shelfline.operators.catalog import CatalogRules, with_urls
from shelfline.operators.reductions import closing_prices
from shelfline.session import collect_bounded, default_output_dir, materialize
from shelfline.sinks.csv_exports import write_exports
from shelfline.sinks.state import JobState
from shelfline.sinks.tables import MAX_PARTITIONS_PER_BATCH, zstd_compression

_LISTING_DAY_KEY = ["code", "crawl_date"]

# A closing card. Its fields start with the order of sightings, so the greater one is the later.
_CARD_FIELD_TYPES = {
    "fetched_at": "TIMESTAMP",
    "card_id": "BIGINT",
    "shop": "STRING",
    "normalized_name": "STRING",
    "brand": "STRING",
    "capacity": "STRING",
    "packing": "STRING",
    "product_key": "STRING",
    "price": "BIGINT",
    "price_after_promotion": "BIGINT",
    "url": "STRING",
}
_CARD_TYPE = f"STRUCT<{', '.join(f'{name}: {kind}' for name, kind in _CARD_FIELD_TYPES.items())}>"
_CHANGE_LOG_COLUMNS = ("card_id", "price", "price_after_promotion")

EXPORT_COLUMNS = (
    *_LISTING_DAY_KEY,
    *(name for name in _CARD_FIELD_TYPES if name != "fetched_at"),
)


def build_change_log(days: DataFrame) -> DataFrame:
    """How each day's ``closing`` card differs from the one that was ``first`` published."""
    change = """
        CASE
            WHEN first IS NULL THEN 'added'
            WHEN first.price != closing.price
                OR first.price_after_promotion != closing.price_after_promotion THEN 'repriced'
            ELSE 'confirmed'
        END AS change
    """
    return days.selectExpr(
        *_LISTING_DAY_KEY,
        "closing.shop",
        change,
        *(f"first.{name} AS old_{name}" for name in _CHANGE_LOG_COLUMNS),
        *(f"closing.{name}" for name in _CHANGE_LOG_COLUMNS),
        "first <=> closing AS removed",
    )


class PublishedPrices:
    """The ``exports`` named ``closing_prices_YYYYMMDD``, and the table ``change_log``.

    The table ``closing_cards`` has each code's and day's last card, and its last one that was on
    time. A batch publishes before it takes effect in the tables, so one that fails or stops is
    simply taken again.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogRules,
        buckets: int | None = None,
    ):
        self.state = JobState(spark, output_dir, buckets)
        self._rules = rules
        day = "code STRING, crawl_date DATE"
        self._cards = self.state.table(
            "closing_cards",
            f"{day}, closing {_CARD_TYPE}, first {_CARD_TYPE}",
            _LISTING_DAY_KEY,
        )
        figures = ", ".join(
            f"{age}{name} BIGINT"
            for age in ("old_", "")
            for name in _CHANGE_LOG_COLUMNS
        )
        self._log = self.state.table(
            "change_log",
            f"{day}, shop STRING, change STRING, {figures}",
            _LISTING_DAY_KEY,
        )

    def publish(self, cards: DataFrame) -> None:
        """Take in the raw cards that landed by the midnight that ends their crawl date."""
        self._take(cards.where(ON_TIME), first="card")

    def restate(self, cards: DataFrame) -> None:
        """Take in the raw cards that landed later, and log what they change."""
        self._take(cards.where(f"NOT ({ON_TIME})"), first="NULL")

    def change_log(self) -> DataFrame:
        """A row for each code and day that the first publication lacks or has with another card."""
        return self._log.read()

    def _take(self, cards: DataFrame, first: str) -> None:
        with zstd_compression(self.state.spark), self.state.batch():
            merged = self._cards.look_up(
                self._closing_cards(cards), "stored"
            ).selectExpr(
                *_LISTING_DAY_KEY,
                "get(stored, 0) AS before",
                "greatest(card, before.closing) AS closing",
                f"greatest({first}, before.first) AS first",
            )
            changed = materialize(merged.where("NOT before <=> struct(closing, first)"))
            self._cards.upsert(changed)
            logged = "NOT (first <=> closing AND before.first <=> before.closing)"
            self._log.upsert(build_change_log(changed.where(logged)))
            self._export_days_of(
                changed.where("NOT before.closing <=> closing").drop("before")
            )

    def _closing_cards(self, cards: DataFrame) -> DataFrame:
        columns = ["href" if name == "url" else name for name in _CARD_FIELD_TYPES]
        closes = with_urls(
            closing_prices(cards, self._rules, columns), self._rules.shops
        )
        return materialize(
            closes.selectExpr(
                *_LISTING_DAY_KEY, f"struct({', '.join(_CARD_FIELD_TYPES)}) AS card"
            )
        )

    def _export_days_of(self, changed: DataFrame) -> None:
        dates = changed.select("crawl_date").distinct()
        if not (found := collect_bounded(dates, MAX_PARTITIONS_PER_BATCH, "dates")):
            return
        stored = self._cards.read().where(
            col("crawl_date").isin([day for (day,) in found])
        )
        days = stored.join(changed, _LISTING_DAY_KEY, "anti").unionByName(changed)
        # In ranges of codes, a listing's nearly equal days travel side by side and compress well.
        write_exports(
            days.selectExpr(*_LISTING_DAY_KEY, "closing.*"),
            f"{self.state.folder}/exports",
            array(
                expr("concat('closing_prices_', date_format(crawl_date, 'yyyyMMdd'))")
            ),
            _LISTING_DAY_KEY,
            columns=EXPORT_COLUMNS,
            keep_others=True,
        )


def late_card_restatement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Publish each day's closing prices, then republish the days that late cards change.

    Returns the log of all corrections. Started again on the same ``output_dir``, it takes the files
    that are new, and cards that it has had before change neither exports nor log.
    """
    output_dir = output_dir or default_output_dir(spark, "late_card_restatement")
    prices = PublishedPrices(
        spark, output_dir, CatalogRules.read(spark, data_dir), buckets
    )
    arrivals = IncrementalSource(spark, data_dir, "raw_cards", output_dir)
    prices.state.expect(arrivals.stored_bytes)
    prices.publish(arrivals.rows)
    prices.restate(arrivals.rows)
    arrivals.mark_taken()
    return prices.change_log()
