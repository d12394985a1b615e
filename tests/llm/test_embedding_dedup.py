import math

import numpy as np
import pytest

from runrate.llm.embedding_dedup import embedding_groups
from runrate.llm.sign_hashing import LshTables, choose_table_shape
from runrate.sources.tables import literal_table
from tests.builders import collect_sorted
from tests.llm.corpus import groups_of, sort_rows


def make_vectors(spark, rows):
    return literal_table(spark, "vec_id long, embedding array<double>", rows)


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def vectors_at_cosine(matrix, cosine, rng):
    """Return a random unit vector with the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=matrix.shape)
    orthogonal = l2_normalize(
        orthogonal - matrix * (orthogonal * matrix).sum(axis=-1, keepdims=True)
    )
    return cosine * matrix + math.sqrt(1 - cosine**2) * orthogonal


def test_groups_and_links_match_brute_force_with_dense_cluster(spark):
    rng = np.random.default_rng(0)
    bases = l2_normalize(rng.normal(size=(250, 32)))
    cluster = vectors_at_cosine(np.tile(bases[0], (150, 1)), 0.976, rng)
    chain = [bases[1]]
    for _ in range(30):
        chain.append(vectors_at_cosine(chain[-1], 0.96, rng))
    matrix = np.vstack(
        [bases, cluster, chain, 3 * bases[:10], bases[5:15], cluster[:3]]
    )
    ids = rng.permutation(len(matrix)).tolist()

    edges = zip(
        *np.nonzero(np.triu(l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.95, 1))
    )
    expected = [
        (vec_id, *group, vec_id == group[0])
        for vec_id, group in zip(ids, groups_of(ids, edges))
    ]
    vectors_df = make_vectors(spark, zip(ids, matrix.tolist()))
    groups_df = embedding_groups(vectors_df, recall=1 - 1e-7, vectors_per_part=40)
    assert collect_sorted(
        groups_df, "vec_id", "component_id", "n_links", "kept"
    ) == sorted(expected)


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(1)
    bases = l2_normalize(rng.normal(size=(2000, 64)))
    neighbors = [
        vectors_at_cosine(bases[:1000], 0.950001, rng),
        vectors_at_cosine(bases[1000:], 0.949999, rng),
    ]
    groups_df = embedding_groups(
        make_vectors(spark, enumerate(np.vstack([bases, *neighbors]).tolist()))
    )
    dropped = collect_sorted(groups_df.filter("NOT kept"), "vec_id", "component_id")
    assert set(dropped) <= {(2000 + base_id, base_id) for base_id in range(1000)}
    assert len(dropped) >= 990


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[(20, [1.0, 0.0])] * 2,
        (21, [1e300, 1e290]),
        (22, [1e-300, 0.0]),
        (None, [2.0, 0.1]),
        (None, [-1.0, 0.0]),
        (22, [0.0, 1.0]),
        (23, [1.0, 0.0, 0.0]),
    ]
    expected = [
        *((vec_id, vec_id, 0, True) for vec_id in range(len(invalid_vectors))),
        *((vec_id, 20, 4, vec_id == 20) for vec_id in (20, 20, 21, 22, None)),
        *((vec_id, vec_id, 0, True) for vec_id in (None, 22, 23)),
    ]
    groups_df = embedding_groups(make_vectors(spark, rows))
    assert collect_sorted(
        groups_df, "vec_id", "component_id", "n_links", "kept"
    ) == sort_rows(expected)


@pytest.mark.parametrize("n_vectors", [0, 1000, 10**6, 10**10])
def test_table_shape_meets_recall_and_bucket_size_targets(n_vectors):
    n_bits, n_tables = choose_table_shape(n_vectors, 0.95, 0.999)
    assert 1 - (1 - (1 - math.acos(0.95) / math.pi) ** n_bits) ** n_tables >= 0.999
    assert n_vectors / 2**n_bits <= 64


@pytest.mark.parametrize("n_vectors", [1000, 10**6, 10**10])
def test_lsh_tables_find_pairs_at_threshold_and_reject_dissimilar_pairs(n_vectors):
    rng = np.random.default_rng(2)
    outcomes_by_cosine = {0.95: [], 0.5: []}
    for seed in range(40):
        tables = LshTables(n_vectors, 0.95, 0.999, seed)
        bases = l2_normalize(rng.normal(size=(250, 64)))
        for cosine, outcomes in outcomes_by_cosine.items():
            sign_bits = (
                np.vstack([bases, vectors_at_cosine(bases, cosine, rng)])
                @ tables.hyperplanes(64)
                > 0
            )
            codes = tables.codes(sign_bits)
            sketches = np.packbits(sign_bits, axis=1)
            a, b = np.arange(500).reshape(2, -1)
            collides = (codes[a] == codes[b]).any(axis=1)
            non_colliding, _ = tables.unmet_before(codes.shape[1], sketches, a, b)
            assert non_colliding.tolist() == a[~collides].tolist()
            outcomes.extend(collides & tables.are_close(sketches)[a, b])
    assert np.mean(outcomes_by_cosine[0.95]) >= 0.998
    assert not any(outcomes_by_cosine[0.5])
