import math

import numpy as np

from furrow.plans import clicks, conversations, embeddings
from tests.oracle import duckdb_frame


def test_embedding_pool_matches_numpy(spark, sf_small):
    emb = duckdb_frame(sf_small, "SELECT label, embedding FROM embeddings")
    got = {r.label: r for r in embeddings.embedding_pool(spark, sf_small).collect()}
    for label, g in emb.groupby("label"):
        m = np.vstack([np.asarray(v, dtype=float) for v in g.embedding])
        assert np.allclose(got[label].mean, m.mean(axis=0))
        assert np.allclose(got[label].sqrtn, m.sum(axis=0) / math.sqrt(len(m)))


def test_pair_features_layout(spark, sf_small):
    rows = conversations.pair_features(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert len(r.input_ids) == len(r.segment_ids) == len(r.input_mask) == 128
        n = sum(r.input_mask)
        assert r.input_mask[:n] == [1] * n and r.input_ids[0] == r.input_ids[0]


def test_eval_basic_ranges(spark, sf_small):
    r = clicks.eval_basic(spark, sf_small).first()
    assert 0 <= r.accuracy <= 1 and r.log_loss > 0 and abs(r.rmse - math.sqrt(r.mse)) < 1e-12 and r.mae <= 1


def test_sequence_accuracy_known_values(spark):
    from furrow.operators.evaluation import sequence_accuracy

    # made-up predicted and target id sequences
    pairs = spark.createDataFrame([([1, 2, 3], [1, 2, 3]), ([1, 5], [1, 2, 4]), ([], [7])], "pred array<bigint>, target array<bigint>")
    r = sequence_accuracy(pairs, "pred", "target").first()
    assert abs(r.token_accuracy - 4 / 7) < 1e-12 and abs(r.sequence_accuracy - 1 / 3) < 1e-12
