import os
import shutil
import tempfile

import pytest

from rillflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="rillflow-test-")
    session = build_session(master="local[4]", app_name="rillflow-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "ckpt"),
                                        "spark.sql.warehouse.dir": os.path.join(scratch, "wh"),
                                        "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
    shutil.rmtree(scratch, ignore_errors=True)


@pytest.fixture()
def scratch_dir():
    path = tempfile.mkdtemp(prefix="rillflow-case-")
    yield path
    shutil.rmtree(path, ignore_errors=True)
