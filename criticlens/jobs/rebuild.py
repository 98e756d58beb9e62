"""Resumable end-to-end pipeline from CSV dumps to trained models."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from criticlens.errors import MissingInputError
from criticlens.jobs import build, ingest, training
from criticlens.reports.evaluation import headline_metrics
from criticlens.settings import DEFAULTS, Settings
from criticlens.sources import files
from criticlens.sources.metrics import read_metrics
from criticlens.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rebuild:
    """Runs the rebuild stages, each reading the stored output of its upstream stages.

    Each stage writes an empty marker file when it starts and another once all its outputs are
    written. Starting a stage invalidates its previous run and all downstream stages.
    """

    warehouse: Warehouse
    source_dir: str | None = None
    settings: Settings = DEFAULTS
    text_vectors: DataFrame | None = None

    def run(self, force: bool = False) -> DataFrame:
        """Run the pending stages, or all stages if `force`, and return the headline metrics."""
        for stage in list(STAGES) if force else self.pending():
            self.run_stage(stage)
        return headline_metrics(read_metrics(self.warehouse))

    def run_stage(self, stage: str) -> None:
        """Run a single stage, even if it has already completed."""
        _log.info("Running stage %s.", stage)
        self._mark(stage, "started")
        STAGES[stage](self)
        self._mark(stage, "finished")

    def pending(self) -> list[str]:
        """Return the first incomplete stage and all stages after it."""
        stage_names, num_completed = list(STAGES), 0
        for marker in self._markers():
            _, stage, event = marker.split(".")
            index = stage_names.index(stage)
            num_completed = (
                min(num_completed, index)
                if event == "started"
                else num_completed + (num_completed == index)
            )
        return stage_names[num_completed:]

    def _markers(self) -> list[str]:
        return files.list_names(
            self.warehouse.spark, f"{self.warehouse.root}/_progress"
        )

    def _mark(self, stage: str, event: str) -> None:
        marker = f"{len(self._markers()):09d}.{stage}.{event}"
        files.write_text(
            self.warehouse.spark, f"{self.warehouse.root}/_progress/{marker}"
        )


def _ingest(run: Rebuild) -> None:
    if run.source_dir is None:
        raise MissingInputError(
            "The ingest stage needs the folder that holds the dumps."
        )
    ingest.ingest_dumps(run.warehouse, run.source_dir)


def _build(run: Rebuild) -> None:
    warehouse = run.warehouse
    reviews = warehouse.read("raw_reviews")
    titles = warehouse.read("raw_titles")
    corpus = warehouse.read_if_present("raw_corpus")
    build.build_warehouse(warehouse, reviews, titles, corpus, run.settings)
    build.require_valid_marts(warehouse)


def _train_sentiment(run: Rebuild) -> None:
    warehouse = run.warehouse
    staged_df = warehouse.read("stage_reviews")
    corpus = warehouse.read_if_present("raw_corpus")
    training.train_sentiment(warehouse, staged_df, corpus)


def _train_score(run: Rebuild) -> None:
    training.train_score(run.warehouse, run.warehouse.read("stage_reviews"))


def _train_anomaly(run: Rebuild) -> None:
    training.train_anomaly(run.warehouse, run.text_vectors)


STAGES: dict[str, Callable[[Rebuild], None]] = {
    "ingest": _ingest,
    "build": _build,
    "train-sentiment": _train_sentiment,
    "train-score": _train_score,
    "train-anomaly": _train_anomaly,
}
