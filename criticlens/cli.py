"""Review-integrity analytics on Spark."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from criticlens.errors import JobError
from criticlens.jobs import experiments, scoring, updates
from criticlens.jobs.rebuild import Rebuild
from criticlens.plans.catalogue import named_queries
from criticlens.session import build_session
from criticlens.settings import Settings
from criticlens.sources.metrics import read_metrics
from criticlens.sources.tables import SCHEMAS
from criticlens.sources.warehouse import NUM_PARTITIONS, Warehouse
from criticlens.streaming import alerts, critics, requests, reviews
from criticlens.streaming.feed import Feed, await_with_compaction

_SHOWN_METRICS = 1000
_STREAMS = {
    "reviews": reviews.keep_reviews_staged,
    "load-quality": reviews.watch_load_quality,
    "burst-alerts": alerts.keep_burst_alerts,
    "critic-stats": critics.keep_critic_stats,
    "requests": requests.answer_requests,
}


class _CommandContext:
    """Holds the SparkSession and arguments for a CLI invocation and implements the commands."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self.spark, self.args = spark, args

    @cached_property
    def warehouse(self) -> Warehouse:
        num_partitions = vars(self.args).get("partitions", NUM_PARTITIONS)
        return Warehouse(self.spark, self.args.warehouse, num_partitions)

    @property
    def text_vectors(self) -> DataFrame | None:
        path = vars(self.args).get("text_vectors")
        return self._read("text_vectors", path) if path else None

    @property
    def settings(self) -> Settings:
        options = vars(self.args)
        return Settings(
            **{f.name: options[f.name] for f in fields(Settings) if f.name in options}
        )

    def _read(self, table: str, path: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def _rebuild(self) -> Rebuild:
        source_dir = vars(self.args).get("source")
        return Rebuild(self.warehouse, source_dir, self.settings, self.text_vectors)

    def _update(self, job: Callable, table: str) -> None:
        input_df = self._read(table, self.args.input)
        changes_df = job(
            self.warehouse, input_df, None, self.text_vectors, self.settings
        )
        changes_df.groupBy("is_new").count().show()
        self.warehouse.maintain()

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            df.show()

    def rebuild(self) -> None:
        self._rebuild().run(self.args.fresh).show(truncate=False)

    def stage(self) -> None:
        self._rebuild().run_stage(self.args.command)

    def metrics(self) -> None:
        metrics_df = read_metrics(self.warehouse).orderBy("model_name", "metric")
        metrics_df.show(_SHOWN_METRICS, truncate=False)

    def train_polish(self) -> None:
        posts = self._read("polish_reviews", self.args.input)
        experiments.train_polish_models(self.warehouse, posts)

    def merge(self) -> None:
        self._update(updates.merge_deliveries, "review_deliveries")

    def refresh(self) -> None:
        self._update(updates.merge_reviews, "raw_reviews")

    def score(self) -> None:
        scorer = scoring.RequestScorer.load(self.warehouse, self.text_vectors)
        self._deliver(scorer.answer(self._read("score_requests", self.args.input)))

    def score_polish(self) -> None:
        requests_df = self._read("score_requests", self.args.input)
        self._deliver(scoring.answer_polish_requests(self.warehouse, requests_df))

    def stream(self) -> None:
        feed = Feed(self.args.input, self.args.files_per_batch, self.args.interval)
        stream_arg = (
            self.text_vectors if self.args.name == "requests" else self.settings
        )
        await_with_compaction(
            _STREAMS[self.args.name](self.warehouse, feed, stream_arg), self.warehouse
        )

    def query(self) -> None:
        self._deliver(named_queries()[self.args.name](self.spark, self.args.data))


def _parser() -> argparse.ArgumentParser:
    options = {
        "--warehouse": {
            "required": True,
            "help": "folder of the stored tables and models",
        },
        "--source": {"required": True, "help": "folder of the CSV dumps"},
        "--input": {"required": True, "help": "Parquet file or folder to process"},
        "--data": {"required": True, "help": "folder of the input tables"},
        "--output": {
            "help": "new Parquet folder for the result, instead of showing it"
        },
        "--text-vectors": {
            "help": "sentence vectors to use as the text channel, not the words"
        },
        "--fresh": {
            "action": "store_true",
            "help": "redo the stages that are already finished",
        },
        "--interval": {
            "help": "keep running, and look for files this often, e.g. '1 minute'"
        },
        "--files-per-batch": {"type": int, "default": Feed.files_per_batch},
        "--partitions": {
            "type": int,
            "default": NUM_PARTITIONS,
            "help": "parts of a new live table",
        },
    }
    settings_flags = []
    for field in fields(Settings):
        settings_flags.append(f"--{field.name.replace('_', '-')}")
        arg_type = date.fromisoformat if field.type is date else field.type
        options[settings_flags[-1]] = {
            "type": arg_type,
            "default": field.default,
            "help": "%(default)s",
        }

    parser = argparse.ArgumentParser(prog="criticlens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, help_text: str, *flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=argparse.RawTextHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for flag in flags:
            subparser.add_argument(flag, **options[flag])
        return subparser

    def add_job(
        name: str, handler: Callable, help_text: str, *flags: str
    ) -> argparse.ArgumentParser:
        return add_command(name, handler, help_text, "--warehouse", *flags)

    rebuild_flags = ("--source", "--fresh", "--text-vectors", *settings_flags)
    add_job(
        "rebuild",
        _CommandContext.rebuild,
        "run the next five stages, or resume them",
        *rebuild_flags,
    )
    add_job(
        "ingest",
        _CommandContext.stage,
        "load the CSV dumps into raw tables",
        "--source",
    )
    add_job(
        "build",
        _CommandContext.stage,
        "build the marts and run the data tests",
        *settings_flags,
    )
    add_job("train-sentiment", _CommandContext.stage, "train the sentiment classifier")
    add_job(
        "train-score",
        _CommandContext.stage,
        "train the model that reads a score from text",
    )
    add_job(
        "train-anomaly",
        _CommandContext.stage,
        "train the detector and score all",
        "--text-vectors",
    )
    add_job(
        "train-polish",
        _CommandContext.train_polish,
        "train both Polish models on posts",
        "--input",
    )
    add_job(
        "metrics",
        _CommandContext.metrics,
        "show the metrics of the latest training runs",
    )
    update_flags = ("--input", "--text-vectors", *settings_flags)
    add_job(
        "merge",
        _CommandContext.merge,
        "apply delivered files to the marts and scores",
        *update_flags,
    )
    add_job(
        "refresh",
        _CommandContext.refresh,
        "apply new raw reviews to the marts and scores",
        *update_flags,
    )
    add_job(
        "score",
        _CommandContext.score,
        "score loose reviews",
        "--input",
        "--output",
        "--text-vectors",
    )
    add_job(
        "score-polish",
        _CommandContext.score_polish,
        "score loose Polish reviews",
        "--input",
        "--output",
    )
    stream_flags = ("--interval", "--files-per-batch", "--partitions", *update_flags)
    stream_parser = add_job(
        "stream",
        _CommandContext.stream,
        "keep a table current from arriving files",
        *stream_flags,
    )
    stream_parser.add_argument("name", choices=_STREAMS)

    queries = named_queries()
    query_help = "\n".join(
        f"{name}: {queries[name].__doc__.splitlines()[0]}" for name in queries
    )
    query_parser = add_command(
        "query",
        _CommandContext.query,
        "run a named query on input tables",
        "--data",
        "--output",
    )
    query_parser.add_argument("name", choices=queries, metavar="name", help=query_help)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On a `JobError`, exit with its message and no traceback."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("criticlens").setLevel(logging.INFO)
    try:
        args.run(_CommandContext(build_session(), args))
    except JobError as error:
        raise SystemExit(str(error)) from error
