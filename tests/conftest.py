"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from pricewright import limits
from pricewright.models.price_models import ModelSettings
from pricewright.models.saved import SavedModels
from pricewright.models.trees import TreeSettings
from pricewright.queries.inputs import DataFolder
from pricewright.session import build_session
from pricewright.sources.versioned import VersionedFolder
from tests import made_up

# Low thresholds that force small tables onto the execution plans meant for large ones.
TIGHT_LIMITS = {
    limits.TASK_ROWS: 60,
    limits.BROADCAST_ROWS: 8,
    limits.INLINE_RULES: 2,
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "pricewright-tests",
        {
            "spark.master": "local[*]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.codegen.cache.maxEntries": "3000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def tight_limits(spark):
    for limit, value in TIGHT_LIMITS.items():
        spark.conf.set(limit.setting, value)
    yield
    for limit in TIGHT_LIMITS:
        spark.conf.unset(limit.setting)


@pytest.fixture(params=["usual limits", "tight limits"])
def either_plan(request):
    """Run a test with both the small-table and the large-table execution plans."""
    if request.param == "tight limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def failing_commit(monkeypatch):
    """Return a context manager that injects and expects a failure after a table writes its files."""
    original_publish = VersionedFolder.publish

    @contextmanager
    def inject_failure(table, after_commit=False):
        def failing_publish(folder, write, number=None):
            if not folder.path.endswith(f"/{table}"):
                return original_publish(folder, write, number)
            if after_commit:
                original_publish(folder, write, number)
            else:
                write(f"{folder.path}/unfinished")
            raise RuntimeError("stopped on purpose")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(VersionedFolder, "publish", failing_publish)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def typical_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def unpriced_dir(tmp_path_factory):
    """Return a data directory in which no listing has a valid price."""
    tables = made_up.make_edge_case_tables()
    tables["listings"] = [
        made_up.make_listing(1, "call us", None),
        made_up.make_listing(2, "0", "0"),
    ]
    return made_up.write_folder(tmp_path_factory.mktemp("unpriced"), **tables)


@pytest.fixture(scope="session")
def small_training_run(spark, awkward_dir, tmp_path_factory):
    data = DataFolder(spark, awkward_dir)
    tree_settings = TreeSettings(max_depth=2)
    settings = ModelSettings(tree=tree_settings, forest=tree_settings)
    model_dir = str(tmp_path_factory.mktemp("small-models"))
    return SavedModels.train(
        data.prepared(), data.classifier.rules, model_dir, settings
    ).version


@pytest.fixture
def small_models(spark, small_training_run, monkeypatch):
    """Patch queries to use shallow models, not yet loaded, trained on the edge-case listings."""
    models = SavedModels(spark, small_training_run)
    monkeypatch.setattr(DataFolder, "saved_models", lambda _: models)
    return models
