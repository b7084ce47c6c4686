"""Test PCA components, the feature store and the design matrix against dense NumPy references."""

from collections import Counter

import numpy as np
import pytest

from starcast.operators import embedding
from starcast.operators.vocabulary import fit_vocabulary
from starcast.queries import deliveries, features, shared_sql
from starcast.queries.workspace import Workspace
from starcast.schemas import INDICATOR_BLOCKS, BUSINESS_FEATURES, NUMERIC_FEATURES
from starcast.settings import EmbeddingSettings
from starcast.sources.feature_store import FeatureStore
from tests.support import to_sorted_pandas, run_sql, table


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def get_categorical_values(profiles):
    tokens = [
        [token for token in (text or "").split(",") if token]
        for text in profiles.categories
    ]
    return {
        "state": [[v] for v in profiles.state],
        "city": [[v] for v in profiles.city],
        "category": tokens,
    }


def build_indicator_matrices(train_profiles, profiles):
    matrices = {}
    for (block, rows), min_count in zip(
        get_categorical_values(train_profiles).items(), (1, 100, 200)
    ):
        counts = Counter(value for row in rows for value in row)
        vocabulary = sorted(
            (v for v in counts if counts[v] >= min_count),
            key=lambda v: (v is not None, v),
        )
        matrices[block] = np.array(
            [
                [v in row for v in vocabulary]
                for row in get_categorical_values(profiles)[block]
            ],
            float,
        )
    return matrices


def test_components_and_embeddings_match_dense_pca(spark, folder):
    profiles = table(folder, "business_profiles")
    train_matrices = build_indicator_matrices(profiles, profiles)
    components = to_sorted_pandas(
        features.indicator_components(spark, folder), "block", "component"
    )
    loadings = {}
    for block, matrix in train_matrices.items():
        block_components, covariance = components[components.block == block], np.cov(
            matrix.T
        )
        variances = np.pad(np.linalg.eigvalsh(covariance)[::-1], (0, 10))[:10]
        np.testing.assert_allclose(
            block_components.explained_variance, variances, atol=1e-12
        )
        np.testing.assert_allclose(
            block_components.explained_share, variances / covariance.trace(), atol=1e-12
        )
        assert list(block_components.loadings.map(len) == 0) == list(variances < 1e-12)
        vectors = np.column_stack(
            [
                v if len(v) else np.zeros(len(covariance))
                for v in block_components.loadings
            ]
        )
        np.testing.assert_allclose(
            covariance @ vectors, vectors * variances, atol=1e-10
        )
        np.testing.assert_allclose(
            vectors.T @ vectors, np.diag(variances >= 1e-12), atol=1e-10
        )
        loadings[block] = vectors

    def project(rows):
        matrices = build_indicator_matrices(profiles, rows)
        return np.hstack(
            [
                (matrices[b] - train_matrices[b].mean(axis=0)) @ loadings[b]
                for b in INDICATOR_BLOCKS
            ]
        )

    current = profiles.drop_duplicates("business_id", keep="last").sort_values(
        "business_id"
    )
    stored = to_sorted_pandas(
        Workspace(spark, folder).saved_store().businesses.read(), "business_id"
    )
    assert list(stored.business_id) == list(current.business_id)
    np.testing.assert_allclose(np.stack(stored.embedding), project(current), atol=1e-10)
    patterns = np.hstack(list(build_indicator_matrices(profiles, current).values()))
    assert len(
        np.unique(np.hstack([patterns, np.stack(stored.embedding)]), axis=0)
    ) == len(np.unique(patterns, axis=0))

    incoming = run_sql(folder, shared_sql.DELIVERED_BUSINESSES).sort_values(
        "business_id"
    )
    indicators = build_indicator_matrices(profiles, incoming)
    embedded = to_sorted_pandas(
        features.embed_new_businesses(spark, folder), "business_id"
    )
    np.testing.assert_allclose(
        np.stack(embedded.embedding), project(incoming), atol=1e-10
    )
    assert list(embedded.is_new) == list(
        ~incoming.business_id.isin(profiles.business_id)
    )
    assert list(embedded.state_known) == list(indicators["state"].any(axis=1))
    assert list(embedded.city_known) == list(indicators["city"].any(axis=1))
    assert list(embedded.n_known_categories) == list(indicators["category"].sum(axis=1))


def test_iterative_solver_matches_dense_solver_for_wide_block(
    spark, data_dir, monkeypatch
):
    profiles = Workspace(spark, data_dir).businesses()
    vocabulary = fit_vocabulary(profiles, EmbeddingSettings(min_category_count=1))
    monkeypatch.setattr(embedding, "DENSE_ROWS", 100)
    dense = embedding.fit_components(profiles, vocabulary, 5)["category"]
    monkeypatch.setattr(embedding, "MAX_DENSE_WIDTH", vocabulary.widths["category"] - 1)
    iterative = embedding.fit_components(profiles, vocabulary, 5)["category"]
    np.testing.assert_allclose(iterative.variances, dense.variances, rtol=1e-9)
    np.testing.assert_allclose(iterative.loadings, dense.loadings, atol=1e-6)
    assert iterative.total_variance == pytest.approx(dense.total_variance)


def test_wide_blocks_with_repeated_eigenvalues_converge(spark):
    profiles = spark.range(20_000).selectExpr(
        "id AS line_no",
        "string(IF(id % 3 = 0, -1, id % 4001)) AS state",
        "string(id % 5000) AS city",
        "string(NULL) AS categories",
    )
    vocabulary = fit_vocabulary(profiles, EmbeddingSettings(min_city_count=1))
    assert (
        min(vocabulary.widths["state"], vocabulary.widths["city"])
        > embedding.MAX_DENSE_WIDTH
    )
    components = embedding.fit_components(profiles, vocabulary, 10)
    np.testing.assert_allclose(components["city"].variances, 4 / 19_999)
    np.testing.assert_allclose(components["state"].variances[1:], 4 / 19_999)
    np.testing.assert_allclose(
        components["state"].loadings.T @ components["state"].loadings,
        np.eye(10),
        atol=1e-9,
    )


def test_single_business_store_has_zero_embedding(spark, odd_dir, tmp_path):
    profile = Workspace(spark, odd_dir).businesses().where("business_id = 'b77'")
    store = FeatureStore.build(profile, str(tmp_path))
    assert [row.embedding for row in store.businesses.read().collect()] == [[0.0] * 30]


def test_refresh_updates_embeddings_only_for_incoming_businesses(spark, odd_dir):
    def collect_embeddings(df):
        return dict(df.select("business_id", "embedding").collect())

    refreshed = deliveries.refresh_business_store(spark, odd_dir)
    stored = collect_embeddings(
        Workspace(spark, odd_dir).saved_store().businesses.read()
    )
    assert collect_embeddings(refreshed) == stored | collect_embeddings(
        features.embed_new_businesses(spark, odd_dir)
    )
    assert refreshed.where("needs_embedding").isEmpty()


def test_design_matrix_imputes_unmatched_ids_but_preserves_nulls(spark, folder):
    ratings = table(folder, "ratings")
    stored = to_sorted_pandas(
        Workspace(spark, folder).saved_store().businesses.read()
    ).set_index("business_id")
    businesses = stored[list(BUSINESS_FEATURES)].join(
        stored.apply(lambda row: row.embedding, axis=1, result_type="expand")
    )
    users = run_sql(folder, shared_sql.USER_FEATURES).set_index("user_id")
    expected = np.hstack(
        [
            np.where(
                ids.isin(lookup.index).to_numpy()[:, None],
                lookup.reindex(ids),
                lookup.mean(),
            )
            for lookup, ids in (
                (users, ratings.user_id),
                (businesses, ratings.business_id),
            )
        ]
    )
    assert expected.shape[1] == 42 and np.isnan(expected).any()

    design_df = features.design_matrix(spark, folder)
    actual = to_sorted_pandas(design_df, "line_no")
    np.testing.assert_allclose(
        np.stack(actual.features), expected.astype(np.float32), rtol=1e-6, atol=1e-12
    )
    np.testing.assert_array_equal(
        actual[list(NUMERIC_FEATURES)], np.stack(actual.features)[:, :12]
    )
    assert (
        design_df.where("latitude IS NULL").count() == np.isnan(expected[:, 10]).sum()
    )
    assert list(actual.label) == list(ratings.stars)
