import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from spendlake.plans.chains import Lake
from spendlake.plans.gold import GoldLayer
from spendlake.queries.inputs import load_silver
from spendlake.service.desk import QuestionDesk
from spendlake.session import LOCAL_JVM_OPTIONS, build_session
from tests import exports

pytest.register_assert_rewrite("tests.compare")

# Test jobs are too short to benefit from the optimising JIT compiler.
TEST_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -Xms2g -Xmn1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{LOCAL_JVM_OPTIONS} {TEST_JVM_OPTIONS}",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("spendlake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_export_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def typical() -> str:
    """Path to an export of 20,000 staging rows."""
    return _get_export_path("sf0.01")


@pytest.fixture(scope="session")
def large() -> str:
    """Path to an export of 200,000 staging rows, enough to put sketches in estimation mode."""
    return _get_export_path("sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return exports.write_edge_case_export(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return exports.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["typical", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def desk_on(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Callable:
    """A `QuestionDesk` factory that builds the gold layer once per export."""

    @cache
    def get_query_service(data_dir: str) -> QuestionDesk:
        gold = GoldLayer(
            spark, str(tmp_path_factory.mktemp("gold")), f"gold_{uuid4().hex[:8]}"
        )
        gold.build(load_silver(spark, data_dir), exports.NOON)
        return QuestionDesk(spark, gold.database)

    return get_query_service


@pytest.fixture
def lake(tmp_path: Path) -> Lake:
    """An empty lake with isolated databases, under a path that needs escaping."""
    suffix = uuid4().hex[:8]
    databases = {
        "silver_database": f"silver_{suffix}",
        "gold_database": f"gold_{suffix}",
    }
    return Lake.under(str(tmp_path / "the lake"), **databases)
