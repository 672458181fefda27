"""Parse and validate recommendation API requests."""

from pyspark.sql import DataFrame

from broadsheet.functions.lists import evaluate_once, distinct_page_ids
from broadsheet.functions.scores import is_finite
from broadsheet.functions.text import is_new_user, user_kind
from broadsheet.operators.summaries import aggregate
from broadsheet.settings import COUNT_MEMBER, SERVED_LIST_SIZE, USER_MEMBER

VALID_LATENCY = f"if({is_finite('latency_ms')} AND latency_ms >= 0, latency_ms, NULL)"


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add a `valid` flag and either the rejection `reason` or the parsed `user_id` and count `n`."""
    # The parser ignores content after the first JSON value, so wrap the payload in an array with
    # a sentinel. The sentinel is the second and last element only if the payload is a single value.
    sentinel = "string(xxhash64(payload))"
    wrapped_payload = (
        f"""try_parse_json(concat('[', payload, ',"', {sentinel}, '"]'))"""
    )

    def get_field(path: str, data_type: str = "variant") -> str:
        return f"try_variant_get(_sealed, '${path}', '{data_type}')"

    body_expr = f"""struct(
        {get_field("[1]", "string")} = {sentinel}
            AND size({get_field("[0]", "map<string,variant>")}) > 0 AS sound,
        schema_of_variant({get_field(f"[0].{USER_MEMBER}")}) AS user_type,
        schema_of_variant({get_field(f"[0].{COUNT_MEMBER}")}) AS count_type,
        {get_field(f"[0].{USER_MEMBER}", "string")} AS user_id,
        {get_field(f"[0].{COUNT_MEMBER}", "int")} AS n)"""
    reason_expr = """
        CASE WHEN _body.sound IS NOT TRUE THEN 'no_json'
             WHEN _body.user_type IS NULL THEN 'missing_user'
             WHEN _body.user_type != 'STRING' THEN 'bad_user'
             WHEN _body.count_type IS NULL THEN NULL
             WHEN _body.count_type != 'BIGINT' OR coalesce(_body.n, 0) < 1 THEN 'bad_count' END"""
    return (
        requests.selectExpr("*", f"{evaluate_once(wrapped_payload)} AS _sealed")
        .selectExpr("* EXCEPT (_sealed)", f"{evaluate_once(body_expr)} AS _body")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "* EXCEPT (_body)",
            "reason IS NULL AS valid",
            "if(reason IS NULL, _body.user_id, NULL) AS user_id",
            f"if(reason IS NULL, coalesce(_body.n, {SERVED_LIST_SIZE}), NULL) AS n",
        )
    )


def get_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return invalid requests with their raw payload and rejection reason."""
    return validated_df.filter("NOT valid").select(
        "request_id", "received_at", "payload", "reason"
    )


def callers(validated_df: DataFrame) -> DataFrame:
    """Aggregate valid requests per user into `n_calls` and the `longest` list size requested."""
    return aggregate(
        validated_df.filter("valid"),
        ["user_id"],
        "count(*) AS n_calls",
        "max(n) AS longest",
    )


def known_callers(callers_df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep callers eligible for personalisation: those with a history record and no new-user id."""
    return callers_df.filter(f"NOT {is_new_user()}").join(users, "user_id", "semi")


def get_candidate_pairs(rerank_requests: DataFrame) -> DataFrame:
    """Return the distinct (user_id, page) pairs in the candidate lists, with page ids trimmed."""
    page_expr = f"explode({distinct_page_ids('candidates')}) AS page"
    return (
        rerank_requests.filter("user_id != ''")
        .selectExpr("user_id", page_expr)
        .distinct()
    )


def with_outcome(validated_df: DataFrame, users: DataFrame) -> DataFrame:
    """Add `outcome`: the rejection reason for invalid requests, otherwise the user category."""
    joined_df = validated_df.join(
        users.selectExpr("user_id", "true AS known"), "user_id", "left"
    )
    return joined_df.selectExpr(
        *validated_df.columns,
        f"""CASE WHEN NOT valid THEN reason
                 WHEN {is_new_user()} THEN 'new_user'
                 WHEN known THEN 'known_user'
                 ELSE 'unknown_user' END AS outcome""",
    )


def latency_by_route(validated_df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute daily latency statistics for new users, other users and rejected requests.

    Percentiles are approximate, with a relative rank error of at most 1 / `accuracy`.
    """
    daily_stats_df = aggregate(
        validated_df.selectExpr("*", f"{VALID_LATENCY} AS ms"),
        ["date(received_at) AS day", f"coalesce({user_kind()}, 'rejected') AS route"],
        "count(*) AS n_requests",
        "count(ms) AS n_timed",
        "max(ms) AS max_ms",
        f"percentile_approx(ms, array(0.5, 0.95, 0.99), {accuracy}) AS p",
    )
    return daily_stats_df.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50_ms", "p[1] AS p95_ms", "p[2] AS p99_ms"
    )
