"""Single-machine reference implementations for validating the approximate and ML jobs."""

from functools import cache

import numpy as np
import pandas as pd

from broadsheet.sql_statements import load_statements
from tests.comparison import run_sql

PAIR_COLUMNS = ["user_id", "page"]
LAYER_NAMES = ("dense_1", "norm_1", "dense_2", "norm_2", "dense_3")


@cache
def rows(name: str, data_dir: str) -> pd.DataFrame:
    """Return the result of a named SQL statement, or the contents of an input table."""
    return run_sql(load_statements().get(name, f"FROM {name}"), data_dir).to_pandas()


def to_pair_set(df: pd.DataFrame) -> set[tuple[str, str]]:
    """Return the distinct (user_id, page) pairs in a DataFrame."""
    return set(zip(df.user_id, df.page))


def was_viewed(pairs: pd.DataFrame, data_dir: str) -> np.ndarray:
    """Return a boolean mask of the pairs that appear in page_views."""
    viewed = to_pair_set(rows("distinct_views", data_dir))
    return np.array([pair in viewed for pair in zip(pairs.user_id, pairs.page)])


def area_under_curve(labels: np.ndarray, scores) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative (ties count half)."""
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = labels.sum()
    return (
        (ranks[labels].sum() - n_positive * (n_positive + 1) / 2)
        / n_positive
        / (~labels).sum()
    )


def load_parameters(data_dir: str) -> list[np.ndarray]:
    """Load the weights and bias of each saved layer, in layer order."""
    layers = rows("saved_layers", data_dir).set_index("layer_name")
    return [
        layers.loc[n, col].astype(float)
        for n in LAYER_NAMES
        for col in ("weights", "bias")
    ]


def _lookup(ids, df: pd.DataFrame, column: str, width: int) -> np.ndarray:
    vectors = dict(zip(df.iloc[:, 0], df[column]))
    return np.array([vectors.get(key, np.zeros(width)) for key in ids], float).reshape(
        -1, width
    )


def load_user_inputs(user_ids, data_dir: str) -> np.ndarray:
    """Load the saved embeddings for the given users."""
    return _lookup(user_ids, rows("saved_user_vectors", data_dir), "embedding", 16)


def load_article_inputs(pages, data_dir: str) -> np.ndarray:
    """Load the saved article embeddings, concatenated with their content vectors."""
    embeddings = _lookup(
        pages, rows("saved_article_vectors", data_dir), "embedding", 16
    )
    content_vectors = _lookup(pages, rows("content_vectors", data_dir), "content", 100)
    return np.hstack([embeddings, content_vectors])


def compute_logits(parameters: list[np.ndarray], inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass. Accepts complex values to support complex-step differentiation."""
    hidden = inputs
    for weights, bias, gamma, beta in (parameters[:4], parameters[4:8]):
        hidden = hidden @ weights.reshape(-1, len(bias)) + bias
        hidden = hidden * (hidden.real > 0)
        hidden = hidden - hidden.mean(axis=1, keepdims=True)
        hidden = (
            hidden / np.sqrt((hidden**2).mean(axis=1, keepdims=True) + 0.001) * gamma
            + beta
        )
    return hidden @ parameters[8] + parameters[9]


def mean_log_loss(logits: np.ndarray, labels: np.ndarray):
    """Compute the mean log loss from logits, without clipping."""
    return np.log(1 + np.exp(np.where(labels, -logits, logits))).mean()


def compute_gradients(objective, parameters: list[np.ndarray]) -> list[np.ndarray]:
    """Differentiate `objective` with the complex-step method, one parameter at a time."""
    perturbed = [param.astype(complex) for param in parameters]
    gradients = []
    for param in perturbed:
        gradients.append(np.zeros(len(param)))
        for i in range(len(param)):
            param[i] += 1e-30j
            gradients[-1][i] = objective(perturbed).imag * 1e30
            param[i] = param[i].real
    return gradients


def compute_hybrid_scores(data_dir: str) -> pd.DataFrame:
    """Compute hybrid scores for all users (rows) and servable pages (columns); NaN if read."""
    users = rows("user_index", data_dir).user_id
    articles = rows("servable_articles", data_dir)
    params = load_parameters(data_dir)
    page_inputs = load_article_inputs(articles.page, data_dir)
    logits = [
        compute_logits(
            params, np.hstack([np.tile(user_input, (len(page_inputs), 1)), page_inputs])
        )
        for user_input in load_user_inputs(users, data_dir)
    ]
    base_scores = (0.25 * articles.popularity + 0.15 * articles.recency).to_numpy()
    scores = pd.DataFrame(
        0.6 / (1 + np.exp(-np.array(logits))) + base_scores, users, articles.page
    )
    return mask_read_pairs(scores, data_dir)


def mask_read_pairs(scores: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Return the user-by-page score matrix with NaN for pages in each user's read set."""
    read_sets = rows("user_read_sets", data_dir)
    read_matrix = read_sets.pivot(index="user_id", columns="page", values="user_idx")
    return scores.mask(read_matrix.reindex_like(scores).notna())


def lookup_values(df: pd.DataFrame, row_ids, column_ids) -> np.ndarray:
    """Look up the value at each pair of row and column labels."""
    indices = df.index.get_indexer(row_ids), df.columns.get_indexer(column_ids)
    assert all((axis_indices >= 0).all() for axis_indices in indices)
    return df.to_numpy()[indices]


def get_top_k_values(df: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return the top `k` values per row, in columns numbered from 1, with NaNs last."""
    top_values = -np.sort(-df.to_numpy(), axis=1)[:, :k]
    return pd.DataFrame(top_values, df.index, range(1, top_values.shape[1] + 1))
