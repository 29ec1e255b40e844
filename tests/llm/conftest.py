import os

import pytest
from pyspark.sql import SparkSession

from sightmill.llm import joins, queries
from sightmill.llm.pieces import PieceModel


@pytest.fixture(scope="session")
def piece_model(spark: SparkSession) -> PieceModel:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return queries.load_piece_model(spark)


@pytest.fixture(params=["broadcast", "shuffle"])
def join_route(request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch) -> None:
    """Run a test with both lookup join strategies: broadcast (small corpora) and shuffle (large corpora)."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
