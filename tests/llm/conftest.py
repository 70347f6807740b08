import pytest

from perilscope import runtime
from tests.support import session_settings


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins so that every join uses its large-table strategy."""
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
