"""The retrain and forecast cycles on the smallest tables: joint decisions, registry
changes, published spans and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import data_dir
from voltcast.plans import cycles
from voltcast.plans.monitoring import publish_forecasts


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_retrain_dry_run_promotes_nothing(spark, small):
    rows = cycles.retrain_cycle(spark, small, dry_run=True,
                                root=tempfile.mkdtemp(prefix="retrain-dry-")).collect()
    assert all(r.outcome in ("dry_run", "rejected") for r in rows)
    assert all(r.stage == "unchanged" for r in rows)


def test_published_vintages_stay_whole(spark, small):
    root = tempfile.mkdtemp(prefix="publish-")
    publish_forecasts(spark, small, "2026-07-30", root).collect()
    dated = os.path.join(root, "dated")
    before = spark.read.parquet(dated).count()
    publish_forecasts(spark, small, "2026-08-02", root).collect()
    assert spark.read.parquet(dated).count() == before
