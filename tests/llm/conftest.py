import os
from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_rows() -> list[tuple]:
    """Return the edge-case rows, some typical rows, and one text that exceeds the batch slice limit."""
    return [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, 30 + 7 * n)) for n in range(30)),
        (8000, generate_text(8000, 520_000, 10**7)),
    ]
