import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, Phase, settings

from tests.support.sessions import create_local_session

pytest.register_assert_rewrite("tests.support.comparison", "tests.support.standards")

# Each example runs a Spark job over many values, so a few examples give enough coverage.
# Shrinking is disabled because it would take minutes per failure.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = create_local_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])
