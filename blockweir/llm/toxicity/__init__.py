"""Toxic passage detection and document-level toxicity scoring.

Each word is scored by its log odds of appearing in toxic versus non-toxic text, and a passage is a maximal scoring
segment of words. The background rate of such segments in non-toxic text is estimated on held-out documents, so long
texts are not flagged for length alone and a single toxic paragraph is not diluted by the surrounding text.
"""

from blockweir.llm.toxicity.evaluation import threshold_curve
from blockweir.llm.toxicity.scoring import ToxicityModel, score_toxicity
from blockweir.llm.toxicity.storage import load_toxicity_model, save_toxicity_model
from blockweir.llm.toxicity.training import fit_toxicity_model

__all__ = [
    "ToxicityModel",
    "fit_toxicity_model",
    "load_toxicity_model",
    "save_toxicity_model",
    "score_toxicity",
    "threshold_curve",
]
