"""Stateful streaming aggregations for staged reviews and weekly load quality metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from criticlens.operators import staging
from criticlens.reports.intake import weekly_load_quality
from criticlens.settings import DEFAULTS, Settings
from criticlens.sources.warehouse import Warehouse
from criticlens.streaming.feed import Feed


def _start_upsert_stream(
    agg_df: DataFrame, feed: Feed, warehouse: Warehouse, table_name: str
) -> StreamingQuery:
    """Upsert each micro-batch's updated groups. They hold totals, so replays are idempotent."""
    table = warehouse.table(table_name)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    return feed.start(writer, warehouse, table_name)


def keep_reviews_staged(
    warehouse: Warehouse, feed: Feed, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain `live_reviews`: each review's preferred record so far and its occurrence count."""
    parsed_df = staging.parse_reviews(
        feed.read(warehouse.spark, "raw_reviews"), settings
    )
    return _start_upsert_stream(
        staging.deduplicate_reviews(parsed_df), feed, warehouse, "live_reviews"
    )


def watch_load_quality(
    warehouse: Warehouse, feed: Feed, settings: Settings = DEFAULTS
) -> StreamingQuery:
    """Maintain `live_load_quality`: ineligible, undated, unscored and late rows by load week."""
    weekly_df = weekly_load_quality(feed.read(warehouse.spark, "raw_reviews"), settings)
    return _start_upsert_stream(weekly_df, feed, warehouse, "live_load_quality")
