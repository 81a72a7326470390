import os
import tempfile

import pytest

from equilake.session import build_session


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="run-")
    return build_session(master="local[*]", shuffle_partitions=8,
                         extra={"spark.checkpoint.dir": ck})


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")
