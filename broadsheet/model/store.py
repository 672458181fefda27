"""Save and load all recommender artifacts as one bundle."""

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from broadsheet.model.scoring import HybridModel, network_to_layers, network_from_layers
from broadsheet.settings import EMBEDDING_SIZE
from broadsheet.sources.bundles import BundleStore, InvalidBundleError


def _model_dimensions(model: HybridModel) -> dict[str, int]:
    return {
        "embedding_size": EMBEDDING_SIZE,
        "vocabulary_size": model.network.vocabulary_size,
    }


def model_to_tables(model: HybridModel) -> dict[str, DataFrame]:
    """Return the three tables used to persist a model."""
    return {
        "layers": network_to_layers(model.user_vectors.sparkSession, model.network),
        "user_vectors": model.user_vectors,
        "article_vectors": model.article_vectors,
    }


@dataclass(frozen=True)
class Recommender:
    """A model with its associated vocabulary, content vectors, indexes and read sets."""

    model: HybridModel
    vocabulary: DataFrame
    content_vectors: DataFrame
    user_index: DataFrame
    catalogue: DataFrame
    read_sets: DataFrame

    @classmethod
    def _table_names(cls) -> list[str]:
        return [field.name for field in fields(cls) if field.name != "model"]

    def save(self, path: str, **details) -> int:
        """Publish this recommender as the current version in `path`, archiving earlier versions."""
        tables = model_to_tables(self.model) | {
            name: getattr(self, name) for name in self._table_names()
        }
        store = BundleStore(self.catalogue.sparkSession, path)
        return store.save(tables, _model_dimensions(self.model) | details).metadata[
            "version"
        ]

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> "Recommender":
        """Load the current or an archived recommender; fails if it is missing or incomplete."""
        bundle = BundleStore(spark, path).load(version)
        tables = bundle.tables
        missing = {
            "layers",
            "user_vectors",
            "article_vectors",
            *cls._table_names(),
        } - tables.keys()
        if missing:
            raise InvalidBundleError(
                f"{bundle.path} lacks the tables {sorted(missing)}"
            )
        network = network_from_layers(tables["layers"])
        model = HybridModel(network, tables["user_vectors"], tables["article_vectors"])
        if not _model_dimensions(model).items() <= bundle.metadata.items():
            raise InvalidBundleError(
                f"{bundle.path} was not saved with the sizes {_model_dimensions(model)}"
            )
        return cls(model, *(tables[name] for name in cls._table_names()))
