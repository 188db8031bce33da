import numpy as np
import pyarrow as pa
import pytest

from lossbook.llm.quality_classifier import QualityModel
from lossbook.llm.text_shape import N_SHAPE_FEATURES
from lossbook.llm.toxicity import ToxicityModel, fit_toxicity
from tests.llm.corpus import generate_text
from tests.support import make_df

TEXTS = pa.array([generate_text(1), "", "!!! ### !!!"])


def test_quality_model_round_trips_and_load_validates_model_type(spark, tmp_path):
    rand = np.random.default_rng(0).random
    model_path = str(tmp_path / "models" / "quality.npz")
    model = QualityModel(
        rand((2, N_SHAPE_FEATURES)),
        rand(N_SHAPE_FEATURES),
        rand(2 * N_SHAPE_FEATURES + 1),
        0.8,
    )
    model.save(spark, model_path)
    assert QualityModel.load(spark, model_path)(TEXTS).equals(model(TEXTS))
    with pytest.raises(ValueError, match="not a toxicity model"):
        ToxicityModel.load(spark, model_path)


def test_model_fitted_on_empty_data_round_trips(spark, no_documents, tmp_path):
    model_path = str(tmp_path / "toxicity.npz")
    model = fit_toxicity(no_documents, make_df(spark, "doc_id long, toxic int", []))
    model.save(spark, model_path)
    assert ToxicityModel.load(spark, model_path)(TEXTS).equals(model(TEXTS))
