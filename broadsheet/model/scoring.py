"""Apply a hybrid model to tables of users and articles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.functions.matrices import to_list_array, to_matrix
from broadsheet.model.network import LAYERS, Network, layer_shapes
from broadsheet.session import materialise
from broadsheet.settings import EMBEDDING_SIZE
from broadsheet.sources.tables import SCHEMAS, read_table

# Network inputs for a user-article pair. Content is stored sparsely because most values are 0.
INPUT_COLUMNS = ("embeddings", "slots", "weights")


def build_input_matrix(
    network: Network, embeddings: pa.Array, slots: pa.Array, weights: pa.Array
) -> np.ndarray:
    """Build the dense network input matrix from a batch of rows with `INPUT_COLUMNS`."""
    inputs = np.zeros((len(embeddings), network.n_inputs))
    content_offset = 2 * EMBEDDING_SIZE
    inputs[:, :content_offset] = to_matrix(embeddings, content_offset)
    row_indices = np.asarray(slots.value_parent_indices())
    inputs[row_indices, content_offset + np.asarray(slots.flatten())] = np.asarray(
        weights.flatten()
    )
    return inputs


def with_input_score(examples: DataFrame, network: Network) -> DataFrame:
    """Add `model_score` to rows with `INPUT_COLUMNS`."""

    @F.arrow_udf("double")
    def model_score(*inputs: pa.Array) -> pa.Array:
        return pa.array(
            network.scores(network.first_sums(build_input_matrix(network, *inputs)))
        )

    return examples.withColumn("model_score", model_score(*INPUT_COLUMNS))


def network_from_layers(layers_df: DataFrame) -> Network:
    """Load a network from its table of five layers, with weights in row-major order."""
    layers = {row.layer_name: row for row in layers_df.head(len(LAYERS) + 1)}
    if layers.keys() != LAYERS.keys():
        raise ValueError(
            f"A saved network needs the layers {list(LAYERS)}, not {list(layers)}"
        )
    for name, shape in layer_shapes(layers["dense_1"].n_in).items():
        if (len(layers[name].weights), len(layers[name].bias)) != (
            np.prod(shape),
            shape[-1],
        ):
            raise ValueError(f"The saved layer {name} doesn't have the shape {shape}")
    return Network(
        np.concatenate([layers[name].weights + layers[name].bias for name in LAYERS])
    )


def network_to_layers(spark: SparkSession, network: Network) -> DataFrame:
    """Serialise a network to the table of layers that `network_from_layers` reads."""
    rows = [
        {
            "layer_name": name,
            "n_in": len(weights),
            "n_out": len(bias),
            "weights": weights.ravel().astype(np.float32),
            "bias": bias.astype(np.float32),
        }
        for name, (weights, bias) in network.layers.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows), SCHEMAS["saved_layers"]
    ).coalesce(1)


def _with_embedding(
    df: DataFrame, vectors: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    """Look up each row's embedding, defaulting to a zero vector for unseen ids."""
    joined = df.join(
        vectors.selectExpr(join_key, "embedding AS _found"), join_key, "left"
    )
    zeros = f"array_repeat(0F, {EMBEDDING_SIZE})"
    return joined.selectExpr(
        "* EXCEPT (_found)", f"coalesce(_found, {zeros}) AS {output_col}"
    )


@dataclass(frozen=True)
class HybridModel:
    """A network with its embedding tables, which grow with the data and so are always joined."""

    network: Network
    user_vectors: DataFrame
    article_vectors: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "HybridModel":
        """Load the serving model; fails if any of its three tables is missing."""
        return cls(
            network_from_layers(read_table(spark, data_dir, "saved_layers")),
            read_table(spark, data_dir, "saved_user_vectors"),
            read_table(spark, data_dir, "saved_article_vectors"),
        )

    def with_user_embedding(self, df: DataFrame) -> DataFrame:
        """Add the `embedding` of each row's user."""
        return _with_embedding(df, self.user_vectors, "user_id", "embedding")

    def _with_article_embedding(self, articles: DataFrame) -> DataFrame:
        return _with_embedding(articles, self.article_vectors, "page", "_article")

    def with_article_inputs(self, pairs: DataFrame, articles: DataFrame) -> DataFrame:
        """Add the page's embedding as `article` and its sparse content as `slots` and `weights`."""
        article_inputs = self._with_article_embedding(articles).selectExpr(
            "page",
            "_article AS article",
            "filter(sequence(0, size(content) - 1), slot -> content[slot] != 0) AS slots",
            "array_remove(content, 0D) AS weights",
        )
        return pairs.join(materialise(article_inputs), "page")

    def with_inputs(self, pairs: DataFrame, articles: DataFrame) -> DataFrame:
        """Add `INPUT_COLUMNS` to the pairs whose page is in `articles` (page, content)."""
        joined = self.with_article_inputs(self.with_user_embedding(pairs), articles)
        embeddings_expr = "concat(embedding, article) AS embeddings"
        return joined.selectExpr(*pairs.columns, embeddings_expr, "slots", "weights")

    def with_article_part(self, articles: DataFrame) -> DataFrame:
        """Replace `content` with `article_part`, precomputing most of the forward pass per page."""
        network = self.network
        width = self.network.n_inputs - EMBEDDING_SIZE

        @F.arrow_udf("array<double>")
        def article_part(inputs: pa.Array) -> pa.Array:
            return to_list_array(network.article_part(to_matrix(inputs, width)))

        embedded = self._with_article_embedding(articles)
        projected = embedded.withColumn(
            "article_part", article_part(F.concat("_article", "content"))
        )
        return projected.drop("_article", "content")

    def with_model_score(self, pairs: DataFrame) -> DataFrame:
        """Replace each pair's `embedding` and `article_part` with its `model_score`."""
        network = self.network

        @F.arrow_udf("double")
        def model_score(embedding: pa.Array, article_part: pa.Array) -> pa.Array:
            user_part = network.user_part(to_matrix(embedding, EMBEDDING_SIZE))
            return pa.array(
                network.scores(user_part + to_matrix(article_part, user_part.shape[1]))
            )

        scored = pairs.withColumn(
            "model_score", model_score("embedding", "article_part")
        )
        return scored.drop("embedding", "article_part")

    def score(self, pairs: DataFrame, articles: DataFrame) -> DataFrame:
        """Score the (user_id, page) pairs whose page is in `articles` (page, content)."""
        article_parts = materialise(self.with_article_part(articles))
        return self.with_model_score(
            self.with_user_embedding(pairs).join(article_parts, "page")
        )
