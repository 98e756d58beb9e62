"""Streaming scoring of ad hoc reviews."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from criticlens.jobs.scoring import RequestScorer
from criticlens.sources.warehouse import Warehouse
from criticlens.streaming.feed import Feed

_ANSWERS_TABLE = "request_answers"


def answer_requests(
    warehouse: Warehouse, feed: Feed, text_vectors: DataFrame | None = None
) -> StreamingQuery:
    """Score each incoming request exactly once, using the models stored when the query starts.

    Retried requests are deduplicated using streaming state, and the file sink's metadata log hides
    any micro-batch that was written but not committed.
    """
    scorer = RequestScorer.load(warehouse, text_vectors)
    scored_df = scorer.answer(feed.read(warehouse.spark, "score_requests"))
    writer = scored_df.writeStream.format("parquet").option(
        "path", f"{warehouse.root}/{_ANSWERS_TABLE}"
    )
    return feed.start(writer, warehouse, _ANSWERS_TABLE)


def read_answers(warehouse: Warehouse) -> DataFrame:
    """Read all committed scoring results."""
    return warehouse.spark.read.parquet(f"{warehouse.root}/{_ANSWERS_TABLE}")
