"""Example-based parser tests. Malformed inputs and request bodies are synthetic."""

from datetime import UTC, datetime

import pytest

from broadsheet.operators import articles, histories, quality, requests, signals
from broadsheet.plans.preparation import dataset
from broadsheet.sources import exports
from tests.comparison import assert_same_rows
from tests.small_tables import (
    make_article,
    time_at,
    make_dataframe,
    history,
    number_records,
    table,
)


def column(df, name: str) -> list:
    return df.toArrow().sort_by(df.columns[0])[name].to_pylist()


def make_history_records(spark, *rows: dict):
    return make_dataframe(spark, "reading_histories", number_records(list(rows)))


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parses_json_and_delimited_lists(spark):
    cases = {
        '["a","b"]': (["a", "b"], ['"a"', '"b"']),
        "['a', \"it's\"]": (["a", "it's"], ["'a'", '"it\'s"']),
        '["a",null]': (["a", None], ['"a"', "null"]),
        "[a, b]": (None, ["a", "b"]),
        "['a' 'b']": (None, ["'a''b'"]),
        '["a"] x': (None, ['"a"x']),
        '"x"': (None, ['"x"']),
        " []\n": ([], [""]),
        "": (None, None),
    }
    parsed_df = histories.compare_list_formats(
        make_history_records(spark, *(history("u", text) for text in cases))
    )
    actual = zip(column(parsed_df, "json_pages"), column(parsed_df, "split_pages"))
    assert dict(zip(cases, actual)) == cases


def test_json_parsing_requires_single_well_formed_string_array(spark):
    malformed = [
        "[1, 2]",
        "[true]",
        '[["a","b"]]',
        '[{"x":1}]',
        '["a"] ["b"]',
        '["a"]]',
    ]
    malformed += ['["a"], "b"]', '["a", 2]', '["a",]', "[,]", '["a\\"]']
    cases = dict.fromkeys(malformed) | {
        '["a]", "[\\"b\\\\", \'1\']': ["a]", '["b\\', "1"]
    }
    parsed_df = histories.compare_list_formats(
        make_history_records(spark, *(history("u", text) for text in cases))
    )
    assert dict(zip(cases, column(parsed_df, "json_pages"))) == cases


def test_malformed_integer_list_parses_to_null(spark):
    cases = dict.fromkeys(
        ["[1][2]", "[1]]", "[[1]]", '["1"]', "[1.5]", "[true]", "[1 2]", "[1,]"]
    )
    cases |= {"[3000000000]": None, " [-1, null,2]\n": [-1, None, 2], "[]": []}
    rows = (history("u", ["a"], number_of_clicks_history=text) for text in cases)
    assert column(
        histories.prepare(make_history_records(spark, *rows)), "clicks"
    ) == list(cases.values())


def test_unquoted_number_does_not_trigger_json_detection(spark):
    prepared_df = histories.prepare(
        make_history_records(spark, history("u", "[404]"), history("v", "[a, b]"))
    )
    assert column(prepared_df, "pages") == [["404"], ["a", "b"]]


def test_parses_large_lists(spark):
    pages = [f"p{n}" for n in range(30_000)] + ['\\"' * 30_000]
    (parsed_row,) = histories.parse_list_columns(
        make_history_records(spark, history("u", pages))
    ).collect()
    assert parsed_row.pages == pages and parsed_row.clicks == list(range(len(pages)))
    assert len(parsed_row.times) == len(parsed_row.scroll_percentage) == len(pages)


def test_non_json_export_is_split_on_commas(spark):
    texts = ["[a, b]", "c,\td", "[]", "", None]
    prepared_df = histories.prepare(
        make_history_records(spark, *(history("u", text) for text in texts))
    )
    assert column(prepared_df, "pages") == [["a", "b"], ["c", "d"], [""], None, None]


def test_keeps_only_in_range_timestamps_from_first_50(spark):
    cases = {
        '["2025-02-03 04:05:06", "2025-02-03T04:05:06-03:00"]': [
            utc(2025, 2, 3, 4, 5, 6),
            utc(2025, 2, 3, 7, 5, 6),
        ],
        "[1738555506123, null, -1, 0, 1924991999, 1924992000]": [
            utc(1970, 1, 1),
            utc(2030, 12, 31, 23, 59, 59),
        ],
        str([-1] * 49 + [60, 120]): [utc(1970, 1, 1, 0, 1)],
        """["2025-02-03T04:05Z", '2025-02-03 04:05-03:00', "2025-02-03 04:05"]""": [
            utc(2025, 2, 3, 4, 5),
            utc(2025, 2, 3, 7, 5),
            utc(2025, 2, 3, 4, 5),
        ],
        f"[18446744073710, -18446744073709,{10**30}, 60]": [utc(1970, 1, 1, 0, 1)],
        "[60][120]": [],
        '[60, "soon"]': [],
        '[60, "12:30:00"]': [],
        "[60.5]": [],
        None: [],
    }
    rows = (history("u", ["a"], timestamp_history=text) for text in cases)
    assert column(
        histories.prepare(make_history_records(spark, *rows)), "times"
    ) == list(cases.values())


def test_lenient_parser_handles_elements_independently(spark):
    record = history(
        "",
        "[a, null, 'b', , c, d]",
        timestamp_history="100000000000, 1, 99999999999, 1, 99999999999999999999",
        timestamp_history_new="x, x, '2025-02-03T04:05Z', x, 2025-02-30 01:01:01, 2025-02-03",
    )
    actual = (
        histories.parse_visits_lenient(make_history_records(spark, record))
        .drop("record_id")
        .toArrow()
    )
    assert [tuple(row.values()) for row in actual.to_pylist()] == [
        (1, None, "a", utc(1973, 3, 3, 9, 46, 40), "main"),
        (3, None, "b", utc(2025, 2, 3, 4, 5), "fallback"),
        (5, None, "c", None, "none"),
        (6, None, "d", None, "none"),
    ]


def test_validates_request_bodies(spark):
    cases = {
        ' {\n"x": {"id_usuario": 1}, "id_usuario": " \\u00e9 "} ': (None, " é ", 5),
        '{"id_usuario": 1, "id_usuario": "", "n_recomendacoes": 2147483647}': (
            None,
            "",
            2**31 - 1,
        ),
        '{"id_usuario": "a", "id_usuario": null}': ("bad_user", None, None),
        '{"id_usuario": {"a": 1}}': ("bad_user", None, None),
        '{"id_usuario": "a", "n_recomendacoes": 5e0}': ("bad_count", None, None),
        '{"id_usuario": "a", "n_recomendacoes": true}': ("bad_count", None, None),
        '{"id_usuario": "a", "n_recomendacoes": 4294967301}': ("bad_count", None, None),
        '{"x": {"id_usuario": "a"}}': ("missing_user", None, None),
        '{"x": null}': ("missing_user", None, None),
    }
    malformed = [
        "{'id_usuario': 'a'}",
        '{"id_usuario": "a"} x',
        '{"id_usuario": "a"}]',
        '"{}"',
        " ",
    ]
    malformed += [
        '{"id_usuario": "a"}, "b"',
        '{"id_usuario": "a",}',
        '{"id_usuario": NaN}',
        "null",
    ]
    cases |= dict.fromkeys(malformed, ("no_json", None, None))
    api_requests = [{"request_id": n, "payload": body} for n, body in enumerate(cases)]
    validated_rows = requests.validate_requests(
        make_dataframe(spark, "api_requests", api_requests)
    ).collect()
    assert {
        row.payload: (row.reason, row.user_id, row.n) for row in validated_rows
    } == cases


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        ' "a", ',
        '\\"',
        "\\",
        "#x",
        "null",
        "\t",
        "﻿é\x00😀",
    ]
    issued_at = datetime(1925, 2, 11, 9, 30, 0, 123456)
    rows = number_records(
        [make_article(text, issued_at, text, text, body=text) for text in texts],
        per_file=4,
    )
    pattern = exports.write_export(
        make_dataframe(spark, "articles", rows), f"{tmp_path}/export"
    )
    assert_same_rows(
        exports.read_articles(spark, pattern).toArrow(), table("articles", rows)
    )


def test_plain_export_files_are_numbered_in_delivery_order(spark, tmp_path):
    header = "page,url,issued,modified,title,body,caption\n"
    (tmp_path / "part 2.csv").write_text(f'{header}c,,,,,"{"long " * 99}",\nd,,,,,,\n')
    (tmp_path / "part 1.csv").write_text(
        f'{header}a,,2022-06-18 20:37:45+00:00,,,"two\nlines",\nb,,yesterday,,kept,,\n'
    )
    actual = (
        exports.read_articles(spark, f"{tmp_path}/part*.csv")
        .toArrow()
        .sort_by("record_id")
    )
    assert actual["page"].to_pylist() == ["a", "b", "c", "d"]
    assert actual["file_no"].to_pylist() == [1, 1, 2, 2]
    assert actual["issued"].to_pylist() == [
        utc(2022, 6, 18, 20, 37, 45),
        None,
        None,
        None,
    ]
    assert actual["title"].to_pylist() == [None, "kept", None, None]


def test_csv_headers_must_match_first_non_empty_file(spark, tmp_path):
    fields = ",".join(f"field{n}" for n in range(10))
    (tmp_path / "1.csv").write_text("")
    (tmp_path / "2.csv").write_text(
        f"record_id,file_no,{fields}\n7,2,ana,member,1,[a],,,,,,\n"
    )
    row = exports.read_histories(spark, f"{tmp_path}/*.csv").first()
    assert (row.record_id, row.user_id, row.history) == (7, "ana", "[a]")

    (tmp_path / "3.csv").write_text(f"{fields}\nbia,member,1,[a],,,,,,\n")
    with pytest.raises(Exception, match="CSV header"):
        exports.read_histories(spark, f"{tmp_path}/*.csv").select("user_id").collect()
    with pytest.raises(ValueError, match="Expected the fields"):
        exports.read_articles(spark, f"{tmp_path}/3.csv")


def test_missing_input_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        exports.read_histories(spark, f"{tmp_path}/*.csv")
    with pytest.raises(ValueError, match="Every history"):
        dataset.require_history(
            make_history_records(spark, history("u", None), history("v", ""))
        )
    with pytest.raises(ValueError, match="pages, content_text"):
        quality.check_training_readiness(
            make_history_records(spark), make_dataframe(spark, "articles", [])
        )


def test_signals_for_identical_counts_and_publish_times(spark):
    articles_df = spark.createDataFrame(
        [("a", 3, time_at()), ("b", 3, time_at())], ["page", "n", "published_at"]
    )
    scored_df = signals.with_relative_recency(signals.with_popularity(articles_df, "n"))
    assert {(row.popularity, row.recency) for row in scored_df.collect()} == {
        (0.5, 0.0)
    }


@pytest.mark.parametrize(
    "sent, issued, verdict",
    [
        ([], time_at(), "no_histories"),
        ([history("u", ["a"])], None, "no_articles"),
        ([history("u", None)], time_at(), "no_valid_history"),
        ([history(None, [None])], time_at(), "ok"),
    ],
)
def test_training_readiness_check_reports_missing_data(spark, sent, issued, verdict):
    articles_df = articles.prepare(
        make_dataframe(spark, "articles", number_records([make_article(None, issued)]))
    )
    readiness_df = quality.check_training_readiness(
        histories.prepare(make_history_records(spark, *sent)), articles_df
    )
    assert readiness_df.first().verdict == verdict
