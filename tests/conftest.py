import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from perilscope.runtime import build_session
from perilscope.sources.states import read_states

pytest.register_assert_rewrite("tests.support")

# Test queries are too short to benefit from the JVM's optimizing JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_JIT_OPTIONS} -Dderby.system.home={tmp_dir}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use an unusual zone with DST to verify that results are independent of the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(
        os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATA_SET", "sf0.01")
    )


@pytest.fixture(scope="module")
def run_ahead(request):
    """Submit `func(name)` to a thread pool for the `name` parameter of each selected test in the module.

    Query planning dominates on small inputs, so running queries concurrently speeds up the suite considerably.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    names = [
        test.callspec.params["name"] for test in tests if "name" in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield lambda func: {name: pool.submit(func, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def states(spark):
    return read_states(spark)
