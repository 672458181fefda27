"""Test the corpus jobs and pipeline on the generated sample tables."""

import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from broadsheet.llm import jobs
from broadsheet.llm.tables import SCHEMAS, read_table
from broadsheet.llm.tokenizer import Tokenizer
from broadsheet.session import set_aside
from broadsheet.sql_statements import load_statements
from tests.brute_force import area_under_curve
from tests.comparison import assert_same_rows
from tests.llm.corpora import with_conflicting_columns


def table(data_dir: str, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def write_input_tables(data_dir: Path, **tables: pa.Table) -> str:
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.url_verdicts, jobs.embedding_duplicates]
)
def test_job_matches_reference_sql(spark, folders, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, table(folders["sample"], name))
        expected = pa.table(connection.sql(load_statements()[job.__name__]))
    assert_same_rows(job(spark, folders["sample"]).toArrow(), expected)


@pytest.mark.parametrize(
    "job, label, n_folds, held_fold, least_area",
    [
        (jobs.quality_scores, "quality", 4, 2, 0.98),
        (jobs.toxicity_scores, "toxic", 5, 0, 0.8),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, folders, tmp_path, job, label, n_folds, held_fold, least_area
):
    labels = table(folders["sample"], "labels").to_pandas()
    scores = job(spark, folders["sample"]).select(
        "doc_id", "held_out", "score", "predicted"
    )
    predictions = scores.toPandas().merge(labels)
    assert list(predictions.held_out) == [
        zlib.crc32(b"%d" % n) % n_folds == held_fold for n in predictions.doc_id
    ]
    holdout = predictions[predictions.held_out]
    assert area_under_curve(holdout[label].to_numpy() == 1, holdout.score) >= least_area

    labels.loc[labels.doc_id.isin(holdout.doc_id), label] ^= 1
    flipped_dir = write_input_tables(
        tmp_path,
        documents=table(folders["sample"], "documents"),
        labels=pa.table(labels),
    )
    assert_same_rows(
        job(spark, flipped_dir).select(scores.columns).toArrow(), scores.toArrow()
    )


def test_each_pipeline_stage_transforms_its_input(spark, folders):
    input_df = read_table(spark, folders["sample"], "documents")
    labels = dict(
        read_table(spark, folders["sample"], "labels")
        .select("doc_id", "quality")
        .collect()
    )
    good_doc = next(
        row
        for row in input_df.collect()
        if labels.get(row.doc_id) and row.n_chars > 3000
    )
    injected = [
        (9001, good_doc.text.replace("e", "E", 1)),
        (9002, good_doc.text + " more"),
        (9003, None),
    ]
    extra_rows = [
        (*row, None, None, None) for row in [*injected, (None, good_doc.text)]
    ] + [tuple(good_doc)]
    docs = with_conflicting_columns(
        input_df.union(spark.createDataFrame(extra_rows, input_df.schema))
    )
    input_dtypes, outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(docs := set_aside(stage(spark, docs, folders["sample"])))
    assert all(output.dtypes == input_dtypes for output in outputs[:-1])
    filtered, exact_deduped, near_deduped, mixed, packed = (
        output.toPandas() for output in outputs
    )

    passed_ids = set(filtered.doc_id)
    assert (
        sum((n in passed_ids) != bool(label) for n, label in labels.items())
        <= len(labels) // 100
    )
    assert {9001, 9002} <= passed_ids and exact_deduped.text.is_unique
    assert set(exact_deduped.text.dropna().str.lower()) == set(
        filtered.text.dropna().str.lower()
    )
    assert {9001, 9002} & set(exact_deduped.doc_id) == {9002} and 9002 not in set(
        near_deduped.doc_id
    )
    assert 0.9 * len(exact_deduped) < len(near_deduped) < len(exact_deduped)
    assert (
        set(mixed.doc_id) < set(near_deduped.doc_id)
        and mixed.doc_id.value_counts().max() == 2
    )
    word_counts = mixed.text.str.split().str.len().groupby(mixed.lang).sum()
    assert dict(word_counts / word_counts.sum()) == pytest.approx(
        jobs.LANGUAGE_WEIGHTS, abs=0.04
    )
    n_tokens = len(
        Tokenizer.load().encoder()(pa.array(mixed.text.fillna("")))[0]
    ) + len(mixed)
    assert (
        packed.n_tokens.sum() == n_tokens
        and not packed.duplicated(["bin_id", "doc_id"]).any()
    )


def test_pipeline_handles_empty_corpus(spark, folders, tmp_path):
    empty = {
        name: table(folders["sample"], name).slice(0, 0)
        for name in ("documents", "labels")
    }
    assert (
        corpus_pipeline.run(spark, write_input_tables(tmp_path, **empty)).collect()
        == []
    )
