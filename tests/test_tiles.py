"""Check that tiled comparisons do not broadcast their input rows."""

from broadsheet.operators.blocks import compare_in_tiles


def test_exploded_queries_are_never_broadcast(spark, capsys):
    queries_df = spark.range(50).selectExpr("id", "explode(sequence(0L, 9L)) AS bucket")
    candidates_df = spark.range(5000).selectExpr("id", "id % 10 AS bucket")
    actual_df = compare_in_tiles(
        queries_df,
        candidates_df,
        ("id", "id"),
        lambda query_tile, _: query_tile,
        "id bigint",
    )
    actual_df.explain()
    plan = capsys.readouterr().out
    assert "BuildLeft" not in plan and plan.count("BuildRight") == 2
    assert actual_df.count() == 500
