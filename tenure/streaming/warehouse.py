"""Run the event consumer as a streaming query."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tenure.operators.consumer import LOG_CONSUMER, consume_in_arrival_order
from tenure.sources.store import Commit, Store
from tenure.streaming.runner import UNTIL_CAUGHT_UP, Trigger, write_to_store

logger = logging.getLogger(__name__)


def start_consumer(
    records: DataFrame,
    warehouse: Store,
    checkpoint: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Update the subscription, ledger, audit trail and dead-letter tables from the event topics.

    Each micro-batch updates all four tables in one commit and logs its counts.
    """

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        logger.info(
            "Consumed a batch: %s", consume_in_arrival_order(commit, batch).asDict()
        )

    return write_to_store(
        records, warehouse, checkpoint, trigger, write_batch, LOG_CONSUMER
    )
