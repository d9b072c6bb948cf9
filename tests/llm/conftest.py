from __future__ import annotations

import pytest

from offblock.llm.documents import TEXT_SETTINGS


@pytest.fixture(autouse=True)
def text_settings(request: pytest.FixtureRequest) -> None:
    """Apply the text-processing settings to each Spark test without leaking them to other tests."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")(
            {**TEXT_SETTINGS, "spark.sql.shuffle.partitions": "3"}
        )
