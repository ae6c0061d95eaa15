"""The credential and the insult in this file are synthetic test data."""

import pyarrow as pa
import pytest

from emberline.llm.quality import QualityModel, train_quality_model
from emberline.llm.toxicity import ToxicityModel, train_toxicity_model
from tests.llm.corpora import documents, generate_text

TEXTS = [generate_text(30, i) + " GROBNIK!!!" * (i % 2) for i in range(40)]


@pytest.fixture(scope="module")
def labelled(spark):
    labels = spark.range(len(TEXTS)).selectExpr(
        "id AS doc_id", "1 - id % 2 AS quality", "id % 2 AS toxic"
    )
    return documents(spark, enumerate(TEXTS)), labels


def test_quality_model_save_load_round_trip(labelled, remote_folder):
    model = train_quality_model(*labelled)
    path = f"{remote_folder}/quality.npz"
    model.save(path)
    loaded = QualityModel.load(path)
    assert loaded.log_odds(pa.array(TEXTS)) == model.log_odds(pa.array(TEXTS))
    assert loaded.training_log_odds == model.training_log_odds
    with pytest.raises(ValueError, match="no toxicity model"):
        ToxicityModel.load(path)


def test_toxicity_model_save_load_round_trip(labelled, tmp_path):
    model = train_toxicity_model(*labelled)
    path = f"{tmp_path}/toxicity.npz"
    model.save(path)
    scores = ToxicityModel.load(path).probabilities(pa.array(TEXTS))
    assert scores == model.probabilities(pa.array(TEXTS))
    assert scores[0].as_py() < 0.3 < scores[1].as_py()
