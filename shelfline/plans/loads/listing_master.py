"""The master table with the latest state of every product code."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfline.operators.aggregates import summarize
from shelfline.operators.catalog import HAS_NAME, CatalogRules
from shelfline.operators.filters import filter_without_pushdown
from shelfline.operators.reductions import OBSERVATION_ORDER, NAME_VARIANT_KEY
from shelfline.plans.loads.load import DEFAULT_BATCHES, IdempotentBatchLoad, LoadedCards
from shelfline.schemas import CARD_FIELDS
from shelfline.session import default_output_dir, materialize

_LATEST_COLUMNS = (
    "shop",
    "name",
    "product_key",
    "price",
    "price_after_promotion",
    "promotion",
    "url",
)
_SCHEMA = (
    "code STRING, first_seen DATE, last_seen DATE, sightings BIGINT, shop STRING, name STRING, "
    "product_key STRING, price BIGINT, price_after_promotion BIGINT, promotion STRING, url STRING, "
    "fetched_at TIMESTAMP, card_id BIGINT"
)


def _merge_listings(
    df: DataFrame, keys: Sequence[str], latest_columns: Sequence[str], **aggregates: str
) -> DataFrame:
    order_by = ", ".join(OBSERVATION_ORDER)
    return summarize(
        df,
        keys,
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
        **aggregates,
        latest=f"max_by(struct({', '.join(latest_columns)}, {order_by}), struct({order_by}))",
    ).selectExpr("* EXCEPT (latest)", "latest.*")


def _merge_by_code(listings: DataFrame) -> DataFrame:
    return _merge_listings(
        listings, ["code"], _LATEST_COLUMNS, sightings="sum(sightings)"
    )


def build_listings(cards: DataFrame, rules: CatalogRules) -> DataFrame:
    """Build one row in the master schema per name variant from valid, distinct raw ``cards``."""
    name_variants = _merge_listings(
        cards.selectExpr("*", "crawl_date AS first_seen", "crawl_date AS last_seen"),
        NAME_VARIANT_KEY,
        [name for name in CARD_FIELDS if name not in NAME_VARIANT_KEY],
        sightings="count(*)",
    )
    enriched = filter_without_pushdown(rules.describe(name_variants), HAS_NAME)
    return enriched.selectExpr(*StructType.fromDDL(_SCHEMA).names)


class ListingMaster(IdempotentBatchLoad):
    """Maintains ``listings``, bucketed by code. One aggregation handles inserts and updates."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        rules: CatalogRules,
        buckets: int | None = None,
    ):
        super().__init__(spark, output_dir, buckets)
        self._rules = rules
        self._loaded = LoadedCards(self.state)
        self._listings = self.state.table("listings", _SCHEMA, ["code"])

    def update(self, cards: DataFrame) -> None:
        new_cards = self._loaded.take_new(cards.where("error IS NULL"))
        incoming = materialize(_merge_by_code(build_listings(new_cards, self._rules)))
        incoming_struct = (
            f"struct({', '.join(name for name in incoming.columns if name != 'code')})"
        )
        combined = self._listings.look_up(incoming, "stored").selectExpr(
            "code", f"inline(concat(stored, array({incoming_struct})))"
        )
        self._listings.upsert(_merge_by_code(combined))

    def read(self) -> DataFrame:
        return self._listings.read().drop(*OBSERVATION_ORDER)


def listing_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert newly landed cards into the master table. Late cards never overwrite newer ones.

    Rerunning with the same ``output_dir`` resumes after the last committed batch.
    """
    output_dir = output_dir or default_output_dir(spark, "listing_upsert")
    rules = CatalogRules.read(spark, data_dir)
    return ListingMaster(spark, output_dir, rules, buckets).catch_up(data_dir, batches)
