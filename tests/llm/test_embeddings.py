"""Embedding links and graph components, against brute force."""

import numpy as np

from rillflow.llm.components import connected_components
from rillflow.llm.embedding_dedup import link_embeddings


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_reach_the_recall_and_are_never_wrong(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    vectors = [list(map(float, c + rng.normal(size=16) * s)) for c in centres for s in (0, 0, 0.1, 0.2, 0.3, 0.4)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [1.0] + [None] * 15, [1.0, 2.0]]
    rows = list(enumerate(vectors + odd))
    found = link_embeddings(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).toPandas().set_index("vec_id")
    unit = np.array(vectors, np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    got = found.n_links.reindex(range(len(vectors))).to_numpy()
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum()
    alone = found.loc[range(len(vectors), len(rows))]
    assert (alone.n_links == 0).all() and alone.kept.all() and (alone.component_id == alone.index).all()
