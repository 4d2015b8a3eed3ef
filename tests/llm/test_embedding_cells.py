"""How vectors are sent to the pairs of cells in which they may have links."""

import numpy as np
import pandas as pd

from spark_cohorts.llm import embedding_links


def test_vectors_are_sent_in_bounded_pieces_and_divided_evenly():
    vectors, pivots, parts = np.random.default_rng(0).normal(size=(2000, 4)), np.eye(4), np.full(4, 25)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cell = (unit @ pivots.T).argmax(axis=1)
    batch = pd.DataFrame({"vec_id": np.arange(2000) * 25, "copies": 1, "unit": [u.tobytes() for u in unit], "cell": cell})
    sent = list(embedding_links._send(batch, pivots, np.full(4, 3.0), parts))
    assert max(map(len, sent)) <= embedding_links.SENT_AT_ONCE
    rows = pd.concat(sent)
    assert len(rows) == 2000 * 100  # each vector meets every part of every cell
    own = rows[rows["low"] == rows["high"]]
    assert len(own) == 2000 and own["low"].value_counts().max() < 60
