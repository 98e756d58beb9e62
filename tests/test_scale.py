"""Tests for query plan scalability, which results on small datasets cannot verify."""

import hashlib
import re
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, md5, when

from criticlens.errors import JobError
from criticlens.jobs import studies, training
from criticlens.models.detector import Detector
from criticlens.operators import marts, staging
from criticlens.operators.joins import join_dimension
from criticlens.plans.catalogue import named_queries
from criticlens.session import session_settings
from criticlens.sources.files import materialise, create_scratch_folder
from criticlens.sources.tables import create_local_dataframe, read_table
from tests.support import (
    assert_same_rows,
    final_plan,
    make_dataframe,
    make_long_reviews,
    write_table,
)

# Disable broadcast joins and lower AQE thresholds so a few kilobytes trigger skew handling.
LARGE_SCALE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def test_join_to_aggregate_splits_skewed_partition(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    facts = spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), md5(F.hex("id")).alias("load")
    )
    joined = join_dimension(facts, facts.groupBy("key").count(), "key")
    with session_settings(spark, LARGE_SCALE_CONFIG):
        assert "skew=true" in final_plan(
            joined.groupBy("key").agg(F.max("load"), F.max("count"))
        )


def test_dimension_join_sorts_by_scalar_keys_and_distinguishes_null_from_empty(spark):
    keys = [(name, day) for name in (None, "", "Ada") for day in (None, 0, 1)]
    rows = [(*key, index) for index, key in enumerate(keys)]
    dimension = create_local_dataframe(
        spark, rows[:-1], "name string, day int, place int"
    )
    facts = create_local_dataframe(spark, keys * 2, "name string, day int")
    joined = join_dimension(facts, dimension, "name", "day")
    with session_settings(spark, LARGE_SCALE_CONFIG):
        assert len(re.findall(r"Sort \[coalesce\(", final_plan(joined))) == 2
    assert Counter(map(tuple, joined.collect())) == Counter(
        [*rows[:-1], ("Ada", 1, None)] * 2
    )


@pytest.mark.parametrize(
    "name", ["top_burst_critics", "mart_coverage", "critic_suspicion_scores"]
)
def test_reviews_are_scanned_once_and_shuffled_without_text(spark, small_dir, name):
    plan = final_plan(named_queries()[name](spark, small_dir))
    (scan,) = re.findall(r"FileScan parquet \[.*review_content.*", plan)
    assert "EqualTo(top_critic,true)" in scan and "loaded_at" not in scan
    assert "review_text" not in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


def test_single_row_group_is_repartitioned_across_cores(spark, tmp_path):
    write_table(tmp_path, "stop_words", [{"word": f"{n:0100}"} for n in range(25_000)])
    df = read_table(spark, str(tmp_path), "stop_words")
    cores = spark.sparkContext.defaultParallelism
    assert df.rdd.getNumPartitions() == (cores if cores >= 4 else 1)
    assert df.columns == ["word", "lang"] and df.distinct().count() == 25_000


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        create_scratch_folder(session, "rows")


def reviews_titles_and_vectors(spark):
    """Return synthetic review, title and embedding DataFrames for a single title."""
    reviews = make_long_reviews(150, 30)
    keys = (hashlib.md5(row["review_content"].encode()).hexdigest() for row in reviews)
    vectors = [{"text_md5": key, "embedding": [*map(ord, key)]} for key in keys]
    title = {
        "title_id": "m/one",
        "release_date": "2020-01-01",
        "consensus_rating": 50.0,
    }
    tables = {"raw_reviews": reviews, "raw_titles": [title], "text_vectors": vectors}
    return [make_dataframe(spark, name, rows) for name, rows in tables.items()]


def test_vector_detector_does_not_materialise_raw_text(spark, warehouse):
    reviews, titles, vectors = reviews_titles_and_vectors(spark)
    with mock.patch.object(
        training, "materialise", wraps=materialise
    ) as materialise_spy:
        scores = training.train_models(
            warehouse, reviews, titles, text_vectors=vectors, with_sentiment=False
        )
    assert scores.select("text_md5").distinct().count() == 150
    assert not any(
        "review_text" in call.args[0].columns for call in materialise_spy.call_args_list
    )


def test_scoring_needs_one_python_worker_per_task(spark):
    text = format_string("word%d word%d", col("id") % 3, col("id") % 7)
    df = materialise(spark.range(0, 60, 1, 1).withColumn("text_cleaned", text))
    detector, _ = Detector(("id",)).fit(df, "id")
    scored = detector.score(df).select("id", "anomaly_score")
    assert final_plan(scored).count("ArrowEvalPython") == 1
    two_step_score = (
        detector.forest.normality(array(detector.input_names)) - detector.threshold
    )
    inputs = detector.inputs(df.withColumn("key", col("id")), "key")
    assert_same_rows(scored, inputs.select("key", two_step_score).toDF(*scored.columns))


def test_extended_study_stages_once_and_excludes_cleaned_text_from_join(spark):
    reviews, titles, vectors = reviews_titles_and_vectors(spark)
    staged = staging.stage_reviews(reviews)
    staged_count = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            staged_count.add(len(batch))
            yield batch

    with mock.patch.object(
        training, "with_features", wraps=marts.with_features
    ) as join_spy:
        study = studies.run_extended_study(
            staged.mapInArrow(count_rows, staged.schema), titles, vectors
        )
    assert study.results.count() == staged_count.value == 150
    assert "text_cleaned" not in join_spy.call_args.args[0].columns
