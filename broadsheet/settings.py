"""Business rules and defaults shared by all jobs."""

from dataclasses import dataclass
from datetime import datetime


@dataclass(frozen=True)
class BlendWeights:
    """Weights of the three ranking signals."""

    model: float = 0.0
    popularity: float = 0.0
    recency: float = 0.0


HYBRID_WEIGHTS = BlendWeights(model=0.60, popularity=0.25, recency=0.15)
COLD_START_WEIGHTS = BlendWeights(popularity=0.7, recency=0.3)

# Ages are computed from a fixed UTC reference time to keep rankings reproducible.
DEFAULT_CLOCK = datetime(2025, 3, 1)
DEFAULT_SEED = 42

# Timestamps outside this year range indicate faulty clocks or incorrect units.
MIN_YEAR = 1970
MAX_YEAR = 2030
MAX_TIMESTAMPS = 50

# Buckets of (maximum age in days, recency score); older articles get STALE_RECENCY.
RECENCY_STEPS = ((1, 1.0), (7, 0.8), (30, 0.6), (90, 0.4), (180, 0.2))
STALE_RECENCY = 0.1

# Fallback for publication timestamps that were exported as the Unix epoch.
DEFAULT_PUBLICATION_TIME = datetime(2024, 1, 1)

VOCABULARY_SIZE = 100
EMBEDDING_SIZE = 16

MAX_POSITIVES = 25
EXAMPLE_BUDGET = 1_000_000

SERVED_LIST_SIZE = 5
RERANKED_LIST_SIZE = 10

# The public API uses Portuguese field names and values.
NEW_USER_PREFIX = "novo_usuario_"
NEW_USER, EXISTING_USER = "novo", "existente"
COLD_START_KIND = "cold_start"
MODEL_KIND = "modelo"
USER_MEMBER = "id_usuario"
COUNT_MEMBER = "n_recomendacoes"
