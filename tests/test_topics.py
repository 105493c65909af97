import numpy as np
from pyspark.ml.clustering import LDA

from tallyworks.models.topics import Topics
from tallyworks.plans.reviews.alternatives import with_term_counts
from tallyworks.storage import materialize


def test_batched_inference_matches_spark_ml_lda(spark):
    rng = np.random.default_rng(0)
    lengths = [0, 1, 3000, *rng.integers(30, size=400)]
    rows = [
        ([f"{i % 3}w{word_id}" for word_id in rng.integers(60, size=size)],)
        for i, size in enumerate(lengths)
    ]
    docs = with_term_counts(
        materialize(spark.createDataFrame(rows, "terms array<string>")), 256
    )
    full_batch_params = {
        "subsamplingRate": 1.0,
        "learningDecay": 1e-9,
        "optimizeDocConcentration": False,
    }
    expected = LDA(
        k=3,
        maxIter=5,
        docConcentration=[1.0],
        topicConcentration=0.01,
        seed=7,
        **full_batch_params,
    ).fit(docs)
    model = Topics.fit(docs, topics=3, passes=5, seed=7)
    assert np.allclose(
        model.concentrations, expected.topicsMatrix().toArray(), rtol=1e-6
    )
    assert list(map(list, model.leading_slots(5))) == [
        row[1] for row in sorted(expected.describeTopics(5).collect())
    ]
    for row in expected.transform(model.with_mixture(docs)).collect():
        assert np.allclose(
            row.mixture.toArray(), row.topicDistribution.toArray(), rtol=1e-6
        )
