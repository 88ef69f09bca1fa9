import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from starloom.session import build_session
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    return build_session("local[*]", "starloom-tests", shuffle_partitions=8,
                         extra={"spark.checkpoint.dir": checkpoints})


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]
