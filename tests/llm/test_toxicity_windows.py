"""Toxicity of long texts depends on their worst passage, not on their length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgerlake.llm import toxicity


def test_evidence_counts_only_within_one_window():
    insults = [f"insult{i}" * 2 for i in range(4)]  # made-up words that the model holds for toxic
    features = np.unique(np.concatenate([toxicity.word_features(pa.array([w])).__next__()[0] for w in insults]))
    model = toxicity.ToxicityModel(features, np.full(len(features), 2, np.float32), -6.0)
    filler = "plain words of a long text " * 400
    texts = [" ".join(insults), filler + " ".join(insults) + " " + filler, filler.join(insults), filler * 20, "", None]
    scores = model.score(pa.array(texts))
    assert (scores[:2] > 0.8).all() and (scores[2:] < 0.1).all()
    edge = [" ".join(["x"] * n + insults) for n in range(0, 2 * toxicity.WINDOW, 7)]
    assert (model.score(pa.array(edge)) > 0.8).all()
