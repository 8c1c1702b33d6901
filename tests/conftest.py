from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Without its native library, Hadoop spawns a process per file; these two settings reduce that overhead.
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
            * (sys.platform == "linux"),
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            # Use an unusual time zone to expose code that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])
