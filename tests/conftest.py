import os
from pathlib import Path

import pytest

from meterledger.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = start_session(
        "local[*]",
        {
            "spark.driver.memory": "3g",
            # Tests run many short queries, which do not benefit from the optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-Dderby.system.home={base_dir} -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            # Use a large UTC offset to expose date logic that depends on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def snapshot_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
