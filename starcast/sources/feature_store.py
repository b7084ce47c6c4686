"""Business feature store shared by training and scoring.

projection/   the vocabulary with its column means and loadings
businesses/   one row per business: numeric features, embedding and source text columns
store.json    vocabulary widths, projection origins and fallback means
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from starcast.functions.literals import double_array
from starcast.operators.embedding import Projection, embedding_names, fit_components
from starcast.operators.features import FeatureTable
from starcast.operators.merging import current_businesses
from starcast.operators.vocabulary import Vocabulary, fit_vocabulary
from starcast.schemas import INDICATOR_BLOCKS, BUSINESS_FEATURES
from starcast.settings import EmbeddingSettings
from starcast.sources import files
from starcast.sources.tables import (
    KeyedTable,
    VersionedFolder,
    read_parquet,
    write_parquet,
)


def _select_model_columns(businesses: DataFrame, n_components: int) -> DataFrame:
    embedding_cols = (
        f"embedding[{i}] AS {name}"
        for i, name in enumerate(embedding_names(n_components))
    )
    return businesses.selectExpr("business_id", *BUSINESS_FEATURES, *embedding_cols)


class FeatureStore:
    """The current version of the feature store at ``path``, usable without the source files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path).current()
        self._saved = files.read_json(spark, f"{self._folder}/store.json")
        self.businesses = KeyedTable(spark, f"{self._folder}/businesses", "business_id")

    @classmethod
    def build(
        cls,
        profiles: DataFrame,
        path: str,
        settings: EmbeddingSettings = EmbeddingSettings(),
    ) -> FeatureStore:
        """Fit vocabularies, components and means on ``profiles`` and save a new store version."""
        spark = profiles.sparkSession
        vocabulary = fit_vocabulary(profiles, settings)
        components = fit_components(profiles, vocabulary, settings.components)
        projection = Projection.of(vocabulary, components)
        current_df = current_businesses(profiles)
        embedded_df = projection.embed(
            current_df, *current_df.drop("business_id").columns
        )
        with VersionedFolder(spark, path).new_version() as folder:
            write_parquet(projection.vocabulary.entries, f"{folder}/projection")
            businesses = KeyedTable(spark, f"{folder}/businesses", "business_id")
            businesses.initialise(embedded_df.select(*current_df.columns, "embedding"))
            features_df = _select_model_columns(businesses.read(), settings.components)
            means = FeatureTable.of("business", features_df).means
            metadata = {
                "widths": vocabulary.widths,
                "origins": projection.origins,
                "means": means,
            }
            files.write_json(spark, f"{folder}/store.json", metadata)
        return cls(spark, path)

    def copy_to(self, path: str) -> FeatureStore:
        """Copy this store to a new version at ``path`` without refitting."""
        with VersionedFolder(self._spark, path).new_version() as folder:
            write_parquet(self.projection().vocabulary.entries, f"{folder}/projection")
            businesses = KeyedTable(self._spark, f"{folder}/businesses", "business_id")
            businesses.initialise(self.businesses.read())
            files.write_json(self._spark, f"{folder}/store.json", self._saved)
        return FeatureStore(self._spark, path)

    def projection(self) -> Projection:
        """Load the saved vocabularies and components."""
        entries = read_parquet(self._spark, f"{self._folder}/projection")
        return Projection(
            Vocabulary(entries, self._saved["widths"]), self._saved["origins"]
        )

    def feature_table(self) -> FeatureTable:
        """Return the model input features, imputing missing embeddings with the mean."""
        means = self._saved["means"]
        n_components = len(self._saved["origins"][INDICATOR_BLOCKS[0]])
        mean_embedding = double_array(
            means[name] for name in embedding_names(n_components)
        )
        imputed_df = self.businesses.read().withColumn(
            "embedding", coalesce("embedding", mean_embedding)
        )
        return FeatureTable(
            "business", _select_model_columns(imputed_df, n_components), means
        )
