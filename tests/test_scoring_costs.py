"""Tests that training and stream scoring use the available cores and avoid redundant work."""

from contextlib import contextmanager
from threading import Event
from unittest.mock import Mock

import pytest
from pyspark.ml.regression import RandomForestRegressor

from pricewright.models import trees
from pricewright.models.features import TARGET
from pricewright.models.price_models import PriceModels
from pricewright.models.saved import SavedModels
from pricewright.models.trees import TreeEnsemble, TreeSettings
from pricewright.queries import pricing, streams
from pricewright.queries.inputs import DataFolder
from pricewright.sources.tables import REQUEST_SCHEMA, stream_parquet
from pricewright.sources.workspace import stored_briefly
from pricewright.streaming import job
from pricewright.streaming.pricing import RequestScorer
from tests.compare import assert_same_rows
from tests.made_up import make_request, write_table


@pytest.mark.parametrize("own_splits", [None, 1])
def test_training_reads_multiple_partitions_per_core_unless_overridden(
    spark, awkward_dir, monkeypatch, tmp_path, own_splits
):
    session, partition_counts = spark.newSession(), []
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    if own_splits:
        session.conf.set("spark.sql.files.minPartitionNum", own_splits)
    data = DataFolder(session, awkward_dir)
    original_conf = session.conf.getAll

    def record_partitions_and_fail(train_df, _):
        partition_counts.append(train_df.rdd.getNumPartitions())
        raise RuntimeError("stopped on purpose")

    monkeypatch.setattr(PriceModels, "fit", record_partitions_and_fail)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        SavedModels.train(data.prepared(), data.classifier.rules, str(tmp_path))
    assert (
        partition_counts == [1]
        if own_splits
        else partition_counts[0] > 2 * spark.sparkContext.defaultParallelism
    )
    assert session.conf.getAll == original_conf


def test_small_binned_dataset_has_lineage_truncated_before_fit(
    spark, monkeypatch, capsys
):
    original_fit = RandomForestRegressor.fit

    def explain_and_fit(estimator, train_df, *args):
        train_df.explain()
        return original_fit(estimator, train_df, *args)

    monkeypatch.setattr(trees, "_FEW_ROWS", 0)
    monkeypatch.setattr(RandomForestRegressor, "fit", explain_and_fit)
    df = spark.range(40).selectExpr(
        "id row_id", "id % 2 actual_price", f"id % 2 * 8D {TARGET}"
    )
    tree = TreeEnsemble.fit(df, TreeSettings(), ["actual_price"])
    plan = capsys.readouterr().out
    assert "ExistingRDD" in plan and "Exchange" not in plan and "Sort" not in plan
    assert tree.predict(df, "found").filter(f"found = {TARGET}").count() == 40


def test_new_request_id_needs_one_state_store_lookup(spark, small_models, tmp_path):
    requests = [
        make_request(request_id, "1", "5", "0", "4", "1") for request_id in range(200)
    ]
    write_table(tmp_path / "inbox.parquet", "price_requests", requests)
    scorer = RequestScorer(small_models, tmp_path / "out")
    query = scorer.start(
        stream_parquet(spark, tmp_path / "inbox.parquet", REQUEST_SCHEMA)
    )
    query.awaitTermination()
    (state_operator,) = query.recentProgress[0].stateOperators
    assert (
        state_operator.customMetrics["rocksdbGetCount"]
        == scorer.priced.read().count()
        == 200
    )


def test_models_load_concurrently_with_first_batch_validation(
    spark, awkward_dir, small_models, monkeypatch
):
    load_started = Event()
    original_load = TreeEnsemble.load

    @contextmanager
    def stage_after_load_starts(*args):
        assert load_started.wait(20)
        with stored_briefly(*args) as staged_df:
            yield staged_df

    def signal_and_load(*args):
        load_started.set()
        return original_load(*args)

    monkeypatch.setattr(job, "stored_briefly", stage_after_load_starts)
    monkeypatch.setattr(TreeEnsemble, "load", Mock(wraps=signal_and_load))
    streamed_df = streams.stream_score_requests(spark, awkward_dir)
    assert TreeEnsemble.load.call_count == 2
    assert_same_rows(streamed_df, pricing.score_requests(spark, awkward_dir))
