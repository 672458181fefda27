"""SQL expressions for computing and blending ranking signals."""

from broadsheet.settings import RECENCY_STEPS, STALE_RECENCY, BlendWeights

# Compare scores at nine decimal places so floating-point noise doesn't affect the ranking.
RANK_SCALE = 1e9


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN (Spark orders NaN above infinity)."""
    return f"(abs({value}) < double('Infinity'))"


def min_max_scale(value: str, min_value: str, max_value: str, if_flat: float) -> str:
    """Scale `value` to [0, 1], or return `if_flat` when all values are equal."""
    return f"coalesce(try_divide({value} - {min_value}, {max_value} - {min_value}), {if_flat}D)"


def stepped_recency(age_days: str) -> str:
    """Score recency as a step function of age, treating future-dated articles as age zero."""
    steps = " ".join(
        f"WHEN {age_days} <= {days} THEN {score}D" for days, score in RECENCY_STEPS
    )
    return f"CASE {steps} WHEN {age_days} IS NOT NULL THEN {STALE_RECENCY}D END"


def decayed_recency(
    age_days: str, half_life_days: float = 7, horizon_days: float = 3650
) -> str:
    """Score recency with exponential decay, returning 0 beyond `horizon_days`."""
    decay = f"pow(0.5D, greatest({age_days}, 0D) / {half_life_days})"
    return f"if({age_days} > {horizon_days}, 0D, {decay})"


def blend_scores(blend: BlendWeights) -> str:
    """Return the weighted sum of model_score, popularity and recency, skipping zero weights."""
    weights = {
        "model_score": blend.model,
        "popularity": blend.popularity,
        "recency": blend.recency,
    }
    return (
        "(" + " + ".join(f"{w}D * {column}" for column, w in weights.items() if w) + ")"
    )


def rank_key(score: str) -> str:
    """Return an integer key that sorts by descending score, rounded to nine decimal places."""
    return f"(-floor({score} * {RANK_SCALE}D + 0.5D))"
