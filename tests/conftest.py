"""Shared fixtures for the Spark session and test data directories."""

import itertools
import os

import pytest

from tests import awkward
from tests.builders import message, make_messages_df
from tillstream.session import build_session
from tillstream.sources.topics import FolderTopic


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Lets the many short-lived sessions and streams share their compiled code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("tillstream tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name, value):
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def topic(tmp_path, setting):
    setting("spark.sql.shuffle.partitions", "2")
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def send(spark, topic):
    offsets = itertools.count()

    def publish(*values, arrival=0):
        messages = [message(next(offsets), value, arrival) for value in values]
        topic.append(make_messages_df(spark, messages).coalesce(1))

    return publish
