"""Small handwritten input tables for tests. All IDs, texts and malformed values are synthetic."""

import json
import math
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from broadsheet.model.network import LAYERS
from broadsheet.settings import DEFAULT_CLOCK
from broadsheet.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<float>": pa.list_(pa.float32()),
}


def time_at(**offset) -> datetime:
    """Return the timestamp at the given offset from `DEFAULT_CLOCK`."""
    return DEFAULT_CLOCK + timedelta(**offset)


def table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Missing fields become null."""
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema((column, _TYPES[dtype]) for column, dtype in fields)
    )


def make_dataframe(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema. Missing fields become null."""
    return spark.createDataFrame(table(name, rows), SCHEMAS[name])


def write(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each input table as a Parquet file and return the directory path."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def number_records(records: list[dict], per_file: int = 8) -> list[dict]:
    """Return the export records with a 1-based `record_id` and `file_no` added."""
    return [
        r | {"record_id": n + 1, "file_no": n // per_file + 1}
        for n, r in enumerate(records)
    ]


def history(user_id: str | None, pages: list | str | None, **fields) -> dict:
    """Build a reading history record.

    If `pages` is a list, valid parallel arrays are generated unless overridden in `fields`.
    """
    if not isinstance(pages, list):
        return {"user_id": user_id, "history": pages} | fields
    indices = range(len(pages))
    timestamps = json.dumps([str(time_at(days=-9, hours=7 * i)) for i in indices])
    defaults = {
        "user_type": "member",
        "history_size": str(len(pages)),
        "timestamp_history": timestamps,
        "number_of_clicks_history": json.dumps(list(indices)),
        "time_on_page_history": json.dumps([1000 * i - 1 for i in indices]),
        "scroll_percentage_history": json.dumps([50.0 * i for i in indices]),
        "page_visits_count_history": json.dumps([1] * len(pages)),
        "timestamp_history_new": timestamps,
    }
    return {"user_id": user_id, "history": json.dumps(pages)} | defaults | fields


def make_article(
    page: str | None, issued: datetime | None, title=None, caption=None, **fields
) -> dict:
    """Build an article record."""
    return {"page": page, "issued": issued, "title": title, "caption": caption} | fields


def view(view_id: int, user_id, page, viewed_at, received_at=None, **fields) -> dict:
    """Build a page view record. `received_at` defaults to `viewed_at`."""
    timestamps = {"viewed_at": viewed_at, "received_at": received_at or viewed_at}
    return {"view_id": view_id, "user_id": user_id, "page": page} | timestamps | fields


def make_rerank_request(
    rerank_id: int, user_id, candidates, top_k=None, requested_at=None
) -> dict:
    """Build a rerank request record."""
    request = {
        "rerank_id": rerank_id,
        "requested_at": requested_at or time_at(hours=1, minutes=30),
    }
    return request | {"user_id": user_id, "candidates": candidates, "top_k": top_k}


def make_vectors(
    spark, id_col: str, matrix: np.ndarray, vector_ddl="embedding array<float>"
) -> DataFrame:
    """Build a DataFrame with one vector per matrix row, keyed by IDs such as `page007`."""
    rows = [(f"{id_col}{n:03d}", row) for n, row in enumerate(matrix.tolist())]
    return spark.createDataFrame(rows, f"{id_col} string, {vector_ddl}")


def parse_row_numbers(ids: pd.Series) -> np.ndarray:
    """Extract the matrix row numbers from IDs generated by `make_vectors`."""
    return ids.str[-3:].astype(int).to_numpy()


def _make_articles() -> list[dict]:
    special_chars = ' "quoted", back\\slash\r\nsecond line\t😀 '
    return [
        make_article("a", time_at(days=-30), "old title"),
        make_article(
            "b",
            time_at(days=-7),
            "Chuva forte, CHUVA fraca",
            "de sol",
            body=special_chars,
            url="",
        ),
        make_article("twin2", time_at(days=-7, seconds=-1), "gol do time"),
        make_article("twin1", time_at(days=-7, seconds=-1), "gol do time"),
        make_article(
            "\tc ",
            time_at(days=-1),
            "São João",
            "são x 42 a_b",
            modified=time_at(microseconds=1),
        ),
        make_article("A", time_at(days=400), "", " "),
        make_article("epoch", datetime(1970, 1, 1), None, "sol chuva 𝒜𝒜 ｚｚ"),
        make_article("unread", datetime(2030, 12, 31, 23, 59, 59), "gol de sol"),
        make_article(" a", time_at(days=-90), "Time de chuva", "o gol"),
        make_article("b", datetime(2031, 1, 1), "a later record with a bad date"),
        make_article("undated", None, "gol"),
        make_article("ancient", datetime(1969, 12, 31, 23, 59, 59), "gol"),
        make_article(None, time_at(days=-2), "no page"),
        make_article("", time_at(days=-2), "empty page"),
        make_article(" \n", time_at(days=-2), "blank page"),
    ]


def _make_histories() -> list[dict]:
    mixed_timestamps = '["2025-02-03T04:05:06-03:00", 1738555506, 1738555506123, null]'
    return [
        history("ana", ["a", "twin1"]),
        history("bia", ["b", " b", None, "gone"], timestamp_history=mixed_timestamps),
        history(
            "all", ["a", "b", "twin1", "twin2", "c", "A", "epoch"], history_size=" +7\t"
        ),
        history(
            "long",
            ["a", "c", "b"] * 20,
            history_size="60.0",
            timestamp_history="[1, 2]",
        ),
        history(None, ["c", "twin2", ""], history_size="3000000000"),
        history("", ["c"], user_type=""),
        history(
            "bare", "[a, b]", timestamp_history="1738555506123, never", history_size="2"
        ),
        history("single", "['a', 'undated']", number_of_clicks_history="[1, 2.5]"),
        history("ana", ["b", "c\n", "b"], time_on_page_history='[1, "long", 3]'),
        history("ana", ["gone"], timestamp_history='["unknown"]'),
        history("cut", '["a", "b'),
        history("none", None),
        history("blank", ""),
        history("😀", []),
        history("ｚ", [" ", None]),
        history("novo_usuario_9", ["a"]),
    ]


def _make_views() -> list[dict]:
    requested_at = time_at(hours=1, minutes=30)
    views = [
        view(
            1,
            "ana",
            " a",
            requested_at,
            user_type="guest",
            time_on_page=math.nan,
            click_count=2,
        ),
        view(2, "ana", "twin1", requested_at, user_type="", scroll_percentage=math.inf),
        view(
            3,
            "ana",
            "a",
            time_at(hours=2, minutes=30, microseconds=-1),
            time_on_page=1e-7,
        ),
        view(4, "ana", "a", time_at(hours=2, minutes=30)),
        view(5, "ana", "twin2", time_at(hours=1, minutes=30, microseconds=-1)),
        view(6, "bia", "c", time_at(hours=2), time_at(hours=26)),
        view(7, "bia", "a", time_at(hours=2), time_at(hours=26, microseconds=1)),
        view(8, "new", "unread", time_at(days=2, hours=1), time_at(days=2)),
        view(9, "new", "b", time_at(days=2, hours=1, seconds=1), time_at(days=2)),
        view(10, "also new", "gone", time_at(days=-1), time_at(days=2)),
        view(11, "ana", "b", None, time_at(days=3)),
        view(12, "ana", "A", datetime(2099, 1, 1), time_at(days=3)),
        view(13, "ana", "epoch", datetime(1969, 12, 31), time_at(days=3)),
        view(14, None, "a", time_at(days=4)),
        view(15, "", "c", time_at(days=13, hours=23)),
        view(16, "pageless", " ", time_at(days=20)),
        view(17, "long", None, time_at(days=5)),
    ]
    return views + views[:3]


def _make_api_requests() -> list[dict]:
    bodies = [{"id_usuario": "ana"}] * 5 + [
        {"id_usuario": "cut", "n_recomendacoes": 2}
    ] * 5
    bodies += [
        {"id_usuario": user} for user in ("all", "bia", " ana", "", "novo_usuario_9", 7)
    ]
    bodies += [
        {"id_usuario": user, "n_recomendacoes": n}
        for user in ("bia", "novo_usuario_")
        for n in (1, 2**31 - 1, 2**31, 0, 5.0, "5", None)
    ]
    payloads = [
        *map(json.dumps, [*bodies, {}, {"ID_USUARIO": "ana"}, [1]]),
        None,
        '{"id_us',
    ]
    latencies = (12.5, None, math.nan, -1.0, 0.0, math.inf, 300.0)
    return [
        {
            "request_id": n,
            "received_at": time_at(minutes=-17 * n),
            "payload": payload,
            "latency_ms": latencies[n % len(latencies)],
        }
        for n, payload in enumerate(payloads)
    ]


def _make_rerank_requests() -> list[dict]:
    return [
        make_rerank_request(
            1, "ana", ["a", " a", "twin1", "twin2", "b", None, "", "gone", "unread"]
        ),
        make_rerank_request(2, "ana", None, 2**31 - 1),
        make_rerank_request(3, "ana", [], 2, time_at(days=1)),
        make_rerank_request(4, "bia", ["c", "a", "epoch", "A"], 3),
        make_rerank_request(5, "bia", ["gone", None], 5, time_at(days=2)),
        make_rerank_request(6, "bia", ["c"], 0),
        make_rerank_request(7, "all", ["twin2"], 1, time_at(days=3)),
        make_rerank_request(8, None, ["a"], 2**31 - 1, time_at(days=4)),
        make_rerank_request(9, "", ["c"], -1, time_at(days=13, hours=23)),
        make_rerank_request(
            10, "new", ["unread", "b", "a"], 1, time_at(days=2, minutes=30)
        ),
    ]


def _make_metrics() -> list[dict]:
    losses = {
        1: "0.9",
        2: " .5 ",
        3: "5e-1",
        4: "nan",
        10: "0.7",
        11: "0.1",
        "012": "0",
        0: "0",
    }
    texts = ("1", "2.", "-INF", "+NaN", "1e999", "0,5", "[1]", "1d", "0x1p3", "", None)
    rows = [
        ("stalls", time_at(), f"epoch_{n}_val_loss", text) for n, text in losses.items()
    ]
    rows += [("improves", time_at(), "epoch_7_val_loss", "0.3")] * 2
    rows += [
        ("messy", time_at(hours=n // 2), "loss", text) for n, text in enumerate(texts)
    ]
    rows += [("messy", time_at(), "note", "None")]
    return [
        dict(zip(("run_id", "logged_at", "metric_name", "metric_text"), row))
        for row in rows
    ]


def make_edge_case_rows() -> dict[str, list[dict]]:
    """Build all input tables with ties, boundary values, nulls, duplicates and malformed values."""
    rng = np.random.default_rng(1)

    def sample_normal(n: int) -> list[float]:
        return rng.normal(scale=0.4, size=n).tolist()

    layers = [
        {"layer_name": name, "n_in": shape[0], "n_out": shape[-1]}
        | {"weights": sample_normal(math.prod(shape)), "bias": sample_normal(shape[-1])}
        for name, shape in LAYERS.items()
    ]
    return {
        "articles": number_records(_make_articles()),
        "reading_histories": number_records(_make_histories()),
        "page_views": _make_views(),
        "api_requests": _make_api_requests(),
        "rerank_requests": _make_rerank_requests(),
        "saved_user_vectors": [
            {"user_id": u, "embedding": sample_normal(16)} for u in ("ana", "nobody")
        ],
        "saved_article_vectors": [
            {"page": p, "embedding": sample_normal(16)} for p in ("a", "b", "gone")
        ],
        "saved_layers": layers,
        "stop_words": [{"word": word} for word in ("de", "de", "do", "o")],
        "run_metrics": _make_metrics(),
    }


def make_topic_rows() -> dict[str, list[dict]]:
    """Extend the edge case rows with four topics and users who mostly read a single topic.

    A fifth of the added articles appear in no reading history, and some users have no history,
    only page views from the first week.
    """
    rng = np.random.default_rng(2)
    tables = make_edge_case_rows()
    pages = [f"page{n}" for n in range(120)]
    n_history_pages, n_topics = 96, 4

    def sample_reads(topic: int, candidates) -> list[str]:
        probabilities = [0.4 if n % n_topics == topic else 0.01 for n in candidates]
        return [pages[n] for n, p in zip(candidates, probabilities) if rng.random() < p]

    def add_views(user_id: str, viewed_pages: list[str], day: int) -> None:
        views = tables["page_views"]
        for page in viewed_pages:
            views.append(view(len(views), user_id, page, time_at(days=day)))

    for n, page in enumerate(pages):
        words = (f"topic{n % n_topics}word{word}" for word in rng.integers(12, size=5))
        tables["articles"].append(make_article(page, time_at(days=-n), " ".join(words)))
    for n in range(460):
        user_id, topic = f"user{n}", n % n_topics
        if n < 400:
            tables["reading_histories"].append(
                history(user_id, sample_reads(topic, range(n_history_pages)))
            )
        else:
            add_views(user_id, sample_reads(topic, range(n_history_pages)), day=6)
        candidates = rng.choice(len(pages), 20, replace=False)
        tables["rerank_requests"].append(
            make_rerank_request(100 + n, user_id, [pages[i] for i in candidates])
        )
        add_views(user_id, sample_reads(topic, candidates), day=7)
    export_tables = ("articles", "reading_histories")
    return tables | {
        name: number_records(tables[name], per_file=200) for name in export_tables
    }
