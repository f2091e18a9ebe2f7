"""Shared support for batch loads: resumption and exactly-once processing of cards."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfline.operators.arrivals import IncrementalSource, split_by_arrival_time
from shelfline.sinks.state import JobState

DEFAULT_BATCHES = 2


class IdempotentBatchLoad(ABC):
    """Base class for loads whose result is unaffected by batch boundaries or replayed cards."""

    def __init__(
        self, spark: SparkSession, output_dir: str, buckets: int | None = None
    ):
        self.state = JobState(spark, output_dir, buckets)

    @abstractmethod
    def update(self, cards: DataFrame) -> None:
        """Update the ``state`` tables from raw cards, which may include previously loaded ones."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""

    def load(self, cards: DataFrame) -> None:
        """Apply one batch of raw cards."""
        with self.state.batch():
            self.update(cards)

    def catch_up(self, data_dir: str, batches: int = DEFAULT_BATCHES) -> DataFrame:
        """Load new ``raw_cards`` rows in arrival order and return the updated table."""
        source = IncrementalSource(
            self.state.spark, data_dir, "raw_cards", self.state.folder
        )
        self.state.expect(source.stored_bytes)
        intervals = split_by_arrival_time(source.rows, batches)
        for interval in intervals:
            self.load(interval.rows_of(source.rows))
            if interval != intervals[-1]:
                source.mark_taken(interval.until)
        source.mark_taken()
        return self.read()


class LoadedCards:
    """Tracks processed card IDs in ``loaded_cards``, committed atomically with each batch."""

    def __init__(self, state: JobState):
        self._ids = state.table("loaded_cards", "card_id BIGINT", ["card_id"])

    def take_new(self, cards: DataFrame) -> DataFrame:
        """Record and return unseen cards, deduplicated. Reads only the batch's ID range."""
        ids = cards.select("card_id")
        id_bounds = ids.selectExpr("min(card_id)", "max(card_id)").first()
        in_range = col("card_id").between(*map(lit, id_bounds))
        self._ids.upsert(self._ids.unseen(ids, in_range))
        return self._ids.unseen(cards, in_range)
