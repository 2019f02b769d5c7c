"""Job output folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from rowtrail.workspace import new_folder, shared_root


def test_folders_are_fresh_and_shared(spark):
    root = shared_root(spark)
    assert root.startswith(spark.conf.get("spark.checkpoint.dir").rstrip("/"))
    a, b = new_folder(spark, "job"), new_folder(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


@pytest.mark.parametrize("master", ["local[8]", "spark://head:7077"])
def test_a_cluster_needs_a_shared_folder(master):
    settings = {"spark.sql.warehouse.dir": "/warehouse"}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)), sparkContext=context)
    if master.startswith("local"):
        assert shared_root(session) == "/warehouse/_rowtrail"
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_root(session)
