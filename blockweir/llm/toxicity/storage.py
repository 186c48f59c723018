"""Toxicity model persistence, so that later batches of a corpus are scored consistently."""

import json
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from blockweir.errors import ConfigurationError
from blockweir.llm.toxicity.lexicon import Lexicon
from blockweir.llm.toxicity.scoring import ToxicityModel
from blockweir.llm.toxicity.segments import ChanceModel
from blockweir.sources.files import Folder

_MODEL_FILE = "toxicity.json"


def save_toxicity_model(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save ``model`` to ``folder`` as human-readable JSON, one term per line. Never overwrites an existing model."""
    model_data = {
        "slope": float(model.slope),
        "intercept": float(model.intercept),
        "chance": asdict(model.chance),
        "word_cost": model.lexicon.word_cost,
        "log_odds": dict(
            zip(model.lexicon.terms.to_pylist(), model.lexicon.log_odds.tolist())
        ),
    }
    Folder(spark, folder).publish_text(
        _MODEL_FILE, json.dumps(model_data, ensure_ascii=False, indent=1)
    )


def load_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load the model saved in ``folder``. It reproduces the original model's scores and passages exactly."""
    if not Folder(spark, folder).has(_MODEL_FILE):
        raise ConfigurationError(f"there is no toxicity model at {folder}")
    model_data = json.loads(Folder(spark, folder).read_text(_MODEL_FILE))
    terms = list(model_data["log_odds"])
    log_odds = list(model_data["log_odds"].values())
    lexicon = Lexicon(
        pa.array(terms, pa.string()), np.array(log_odds, float), model_data["word_cost"]
    )
    return ToxicityModel(
        lexicon,
        ChanceModel(**model_data["chance"]),
        model_data["slope"],
        model_data["intercept"],
    )
