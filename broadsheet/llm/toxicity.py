"""Toxicity scoring by k-nearest neighbours, using exact TF-IDF cosine similarity."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from broadsheet.llm import documents
from broadsheet.llm.arrays import (
    to_list_array,
    row_indices_to_offsets,
    sizes_to_offsets,
    offsets_to_row_indices,
    pack,
    concat_ranges,
    rebatch,
    unpack,
)
from broadsheet.llm.block_max import BlockMaxIndex, SparseVectors
from broadsheet.llm.learning import (
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
    smooth_labels,
)
from broadsheet.llm.words import (
    Parts,
    shingle_hashes,
    split_words,
    count_codes_per_text,
    word_hashes,
)
from broadsheet.operators.ordering import top_k_per_group, take_ordered
from broadsheet.session import set_aside

_SCORE_SCHEMA = (
    "doc_id bigint, score double, "
    "evidence array<struct<example_id: bigint, label: int, cosine: double>>"
)
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"
_MAX_TERM_CHARACTERS = 64
# A term must be this many times as frequent in toxic examples as in clean ones. In a large sample,
# even a common word's weak association is statistically significant.
_MIN_LIFT = 4
# Added to the cosine distance so that an exact match doesn't dominate the weighted vote.
_MIN_DISTANCE = 0.1


@dataclass(frozen=True)
class ToxicityOptions:
    """Limits on the data collected and sent to tasks, and the number of nearest neighbours."""

    max_examples: int = 20_000
    max_terms: int = 4096
    neighbours: int = 15
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary with its IDF, the indexed examples, and the score calibration parameters."""

    terms: pa.Array
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    intercept: float = 0.0
    slope: float = 0.0

    def votes(
        self, neighbour_indices: np.ndarray, similarities: np.ndarray
    ) -> np.ndarray:
        """Return the toxic fraction of each text's neighbours, weighted by inverse distance.

        The class prior over all examples counts as an extra neighbour with zero similarity.
        """
        weights = (neighbour_indices >= 0) / (1 - similarities + _MIN_DISTANCE)
        prior_weight = 1 / (1 + _MIN_DISTANCE)
        prior = (self.labels.sum() + 1) / (len(self.labels) + 2)
        toxic_weight = (weights * np.append(self.labels, 0)[neighbour_indices]).sum(
            axis=1
        )
        return (toxic_weight + prior_weight * prior) / (
            weights.sum(axis=1) + prior_weight
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a calibrated k-NN model on a bounded sample of `labels` (`doc_id`, `label` 1 for toxic).

    Abuse is typically a few words in a long text, so similarity over the full vocabulary would only
    match on topic. Vectors are therefore restricted to terms associated with toxic examples,
    weighted by their IDF over all of `docs`. A fifth of the examples is held out from feature
    selection, and their leave-one-out votes calibrate the score with Platt scaling.

    Near-duplicates count as one example. See `sample_labelled_documents` for how null and duplicate
    labels are handled. With no labels, every document scores 0.5.
    """
    sample = sample_labelled_documents(docs, labels, options.max_examples, options.seed)
    with_minhash = sample.mapInArrow(
        _with_min_shingle_hash, f"{sample.schema.toDDL()}, shingle bigint"
    )
    deduplicated = top_k_per_group(with_minhash, "shingle, label", 1, ["doc_id"])
    calibration_flag = f"pmod(xxhash64(doc_id, {options.seed}), 5) = 0 AS calibrates"
    examples = set_aside(
        deduplicated.selectExpr("doc_id", "label", "text", calibration_flag)
    )
    terms = _select_discriminative_terms(
        examples.filter("NOT calibrates"), options.max_terms
    )
    idf = _compute_idf(docs, terms)
    term_counts = examples.mapInArrow(
        partial(_with_term_counts, terms=terms),
        "doc_id bigint, label int, calibrates boolean, terms binary, counts binary",
    )
    return _fit_calibrated_model(
        term_counts.toArrow().sort_by("doc_id"), terms, idf, options.neighbours
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a document-level `score` from 0 to 1, and the neighbours as `evidence`.

    There is no shuffle. A text with none of the model's terms, such as a null or empty one, has no
    evidence and gets the calibrated score for such examples. Similarity ties are broken by index
    order. The score depends only on the text, so null ids and duplicate rows are preserved. Other
    columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(documents.doc_id(), documents.text())
    return texts.mapInArrow(partial(_score_batches, model=model), _SCORE_SCHEMA)


def count_terms(
    texts: pa.Array, terms: pa.Array | None = None
) -> tuple[pa.Array, SparseVectors]:
    """Count the lower-cased alphanumeric tokens in each text, restricted to `terms` if given."""
    words = split_words(texts)
    tokens = Parts.of(
        pc.split_pattern_regex(
            pc.utf8_lower(words.dictionary), _NON_ALPHANUMERIC_PATTERN
        )
    )
    terms = tokens.dictionary if terms is None else terms
    codes = pc.index_in(tokens.dictionary, terms).fill_null(-1).to_numpy()[tokens.codes]
    word_offsets = row_indices_to_offsets(
        tokens.owners[codes >= 0], len(words.dictionary)
    )
    terms_per_word = np.diff(word_offsets)[words.codes]
    term_ids = codes[codes >= 0][
        concat_ranges(word_offsets[words.codes], terms_per_word)
    ]
    row_indices, term_ids, counts = count_codes_per_text(
        np.repeat(words.owners, terms_per_word), term_ids
    )
    return terms, SparseVectors(
        term_ids, counts, row_indices_to_offsets(row_indices, len(texts))
    )


def tfidf_vectors(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Weight terms by (1 + ln count) * IDF and L2-normalise each vector."""
    row_indices = offsets_to_row_indices(counts.offsets)
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    )


def _with_min_shingle_hash(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        shingles, offsets = shingle_hashes(*word_hashes(batch["text"]), width=5)
        min_hashes = np.minimum.reduceat(shingles.view(np.int64), offsets[:-1])
        yield batch.append_column("shingle", pa.array(min_hashes))


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Select the terms most strongly associated with label 1, ranked by the G statistic.

    Among n unrelated terms, the largest G is about 2 ln n by chance, so a term must exceed that.
    """
    n_examples, n_toxic = examples.selectExpr("count(*)", "count_if(label = 1)").first()
    if not 0 < n_toxic < n_examples:
        return pa.array([], pa.string())

    def count_docs_by_label(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches, "text"):
            terms, counts = count_terms(batch["text"])
            is_toxic = (
                batch["label"].to_numpy()[offsets_to_row_indices(counts.offsets)] == 1
            )
            toxic_counts = np.bincount(counts.terms[is_toxic], minlength=len(terms))
            clean_counts = np.bincount(counts.terms[~is_toxic], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": clean_counts}
            )

    def log_likelihood(toxic: str, clean: str) -> str:
        summands = (
            f"if({n} > 0, ({n}) * ln(({n}) / ({toxic} + {clean})), 0)"
            for n in (toxic, clean)
        )
        return f"({' + '.join(summands)})"

    n_clean = n_examples - n_toxic
    g_statistic = (
        f"2 * ({log_likelihood('toxic', 'clean')}"
        f" + {log_likelihood(f'{n_toxic} - toxic', f'{n_clean} - clean')}"
        f" - {log_likelihood(str(n_toxic), str(n_clean))})"
    )
    candidate_terms = (
        examples.select("label", "text")
        .mapInArrow(count_docs_by_label, "term string, toxic bigint, clean bigint")
        .filter(F.length("term") <= _MAX_TERM_CHARACTERS)
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic + clean > 1")
        .transform(set_aside)
    )
    high_lift_terms = candidate_terms.filter(
        f"toxic / {n_toxic} >= {_MIN_LIFT} * clean / {n_clean}"
    )
    significant_terms = high_lift_terms.filter(
        f"{g_statistic} > {2 * math.log(candidate_terms.count() + 1)}"
    )
    return (
        take_ordered(significant_terms, max_terms, [f"-{g_statistic}", "term"])
        .toArrow()["term"]
        .combine_chunks()
    )


def _compute_idf(docs: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    # The extra entry after the last term holds the total document count.
    def count_docs_per_term(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(terms) + 1, np.int64)
        for batch in rebatch(batches, "text"):
            np.add.at(totals, count_terms(batch["text"], terms)[1].terms, 1)
            totals[-1] += len(batch)
        yield pa.record_batch({"term": np.flatnonzero(totals), "n": totals[totals > 0]})

    partial_counts = docs.select(documents.text()).mapInArrow(
        count_docs_per_term, "term bigint, n bigint"
    )
    term_ids, doc_frequencies = (
        partial_counts.groupBy("term").sum("n").toArrow().columns
    )
    totals = np.bincount(
        term_ids.to_numpy(), doc_frequencies.to_numpy(), len(terms) + 1
    )
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def _with_term_counts(
    batches: Iterable[pa.RecordBatch], terms: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        term_ids, counts, offsets = count_terms(batch["text"], terms)[1]
        with_terms = batch.drop_columns("text").append_column(
            "terms", pack(term_ids.astype("i4"), offsets)
        )
        yield with_terms.append_column("counts", pack(counts.astype("i4"), offsets))


def _fit_calibrated_model(
    examples: pa.Table, terms: pa.Array, idf: np.ndarray, k: int
) -> ToxicityModel:
    term_ids, offsets = unpack(examples["terms"], np.int32)
    counts = SparseVectors(term_ids, unpack(examples["counts"], np.int32)[0], offsets)
    # Sort so that examples with the same terms share index blocks, tightening the block-max bounds.
    order = pc.sort_indices(examples["terms"]).to_numpy().astype(np.int64)
    vectors = tfidf_vectors(counts.take(order), idf)
    example_ids, labels, is_calibration = (
        examples[name].to_numpy()[order] for name in ("doc_id", "label", "calibrates")
    )
    model = ToxicityModel(
        terms, idf, BlockMaxIndex(vectors, len(terms)), example_ids, labels, k
    )

    calibration_indices = np.flatnonzero(is_calibration)
    neighbour_indices, similarities = model.index.search(
        vectors.take(calibration_indices), k + 1
    )
    non_self_positions = np.argsort(
        neighbour_indices == calibration_indices[:, None], axis=1, kind="stable"
    )[:, :k]
    votes = model.votes(
        *(
            np.take_along_axis(arr, non_self_positions, axis=1)
            for arr in (neighbour_indices, similarities)
        )
    )
    intercept, (slope,) = fit_logistic(
        votes[:, None], smooth_labels(labels[calibration_indices])
    )
    return replace(model, intercept=intercept, slope=slope)


def _score_batches(
    batches: Iterable[pa.RecordBatch], model: ToxicityModel
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text"):
        vectors = tfidf_vectors(count_terms(batch["text"], model.terms)[1], model.idf)
        neighbour_indices, similarities = model.index.search(vectors, model.neighbours)
        matched_indices = neighbour_indices[neighbour_indices >= 0]
        evidence = pa.StructArray.from_arrays(
            [
                model.example_ids[matched_indices],
                model.labels[matched_indices],
                similarities[neighbour_indices >= 0],
            ],
            ["example_id", "label", "cosine"],
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": sigmoid(
                    model.intercept
                    + model.slope * model.votes(neighbour_indices, similarities)
                ),
                "evidence": to_list_array(
                    evidence, sizes_to_offsets((neighbour_indices >= 0).sum(axis=1))
                ),
            }
        )
