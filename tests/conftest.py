from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))


@pytest.fixture(scope="session")
def spark():
    from blotter.session import build_session

    s = build_session("local[4]", "blotter-tests", shuffle_partitions=8)
    if not s.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="blotter-tests-")
        s.sparkContext.setCheckpointDir(folder)
        s.conf.set("spark.checkpoint.dir", folder)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def small_dir():
    from frames import data_dir

    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    from frames import data_dir

    return data_dir("odd")


@pytest.fixture(scope="session")
def medium_dir():
    from frames import data_dir

    return data_dir("sf0.1")
