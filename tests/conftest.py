import os
from pathlib import Path

import pytest

from tests.awkward_tables import generate_dirty_tables
from tests.support import get_physical_plan, write_tables
from tickerloom.catalog import JOBS
from tickerloom.session import build_session
from tickerloom.sources.published import Draft
from tickerloom.sources.scratch import Scratch

JVM_OPTIONS = "-XX:+UseParallelGC -Xms3g -Xmn1g -XX:MetaspaceSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session with task retries. The unusual time zone exposes any reliance on UTC."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.codegen.fallback": "false",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_dirty_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize a test over the three raw datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def root(tmp_path):
    """Per-test output root directory."""
    return str(tmp_path / "out put")


@pytest.fixture
def run(spark, tmp_path):
    """Run a job by name against raw tables containing only the given rows."""
    return lambda job, **tables: JOBS[job](
        spark, write_tables(tmp_path / job, **tables)
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every scratch and draft table that a job writes."""
    plans = []
    write_scratch = Scratch.table
    write_draft = Draft._write

    def scratch_spy(scratch, df, *args):
        plans.append(get_physical_plan(df))
        return write_scratch(scratch, df, *args)

    def draft_spy(draft, table, df, *args):
        plans.append(get_physical_plan(df))
        return write_draft(draft, table, df, *args)

    monkeypatch.setattr(Scratch, "table", scratch_spy)
    monkeypatch.setattr(Draft, "_write", draft_spy)
    return plans


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans: no partition coalescing, no auto-broadcast, low skew thresholds."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
