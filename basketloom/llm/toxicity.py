"""Toxicity scoring with a factorization machine over hashed terms.

The model learns a weight per term as well as pairwise interactions, such as an insult co-occurring with the mention
of a group. A text's terms are its distinct lowercased words, stripped of punctuation, plus the stems of the longer
ones. Each term is hashed into one of 2^32 buckets, and a model stores only the buckets it has learned parameters for.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from basketloom.llm.factorization import Examples, TrainingConfig, FactorizationMachine
from basketloom.llm.frames import unique_column_name
from basketloom.llm.ragged import (
    Words,
    split_bytes,
    to_numpy_mask,
    flatten_bytes,
    lengths_to_offsets,
)
from basketloom.llm.samples import sample_labelled_docs
from basketloom.llm.workers import Batches, map_batches, apply_text_udf

# Training sample limits: the number of labelled rows and the total number of terms across them.
SAMPLE_ROWS = 40_000
SAMPLE_TERMS = 2**24
THRESHOLD = 0.5
# Length of the prefix used as a word's stem, an extra term shared with its inflections and compounds.
STEM_CHARS = 5

# Non-ASCII punctuation to trim from both ends of a word.
_UNICODE_PUNCTUATION = "«»‹›“”„‘’‚…–—¡¿。，、！？：；"
_PUNCTUATION_TO_SPACE = np.frombuffer(
    bytes.maketrans(string.punctuation.encode(), b" " * 32), np.uint8
)


@dataclass(frozen=True)
class ToxicityModel:
    """A picklable toxicity classifier. `terms` holds the term hashes in the feature order of `machine`."""

    terms: pa.Array
    machine: FactorizationMachine

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_terms: int = SAMPLE_TERMS,
        fitting: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Fit on the full texts that `sample_labelled_docs` draws from the documents in `labels` (`doc_id`, `toxic`).

        Every term found in at least two sampled rows is a feature, with no cap on the vocabulary size. Labels with a
        null id or a value other than 0 or 1 are ignored, and an id with both labels is toxic. Duplicate rows count
        once. Unless both classes are present, all texts get the same score, which is below 0.5 unless all labels are
        1. Extra columns in either DataFrame are ignored.
        """
        features = apply_text_udf(hashed_terms, "array<int>")
        size_expr = "size(features)"
        sample = sample_labelled_docs(
            docs,
            labels,
            "toxic",
            features,
            size_expr,
            sample_rows,
            sample_terms,
            fitting.seed,
        )
        vocabulary = (
            sample.select(F.explode("features").alias("term"))
            .groupBy("term")
            .count()
            .filter("count > 1")
        )
        terms = vocabulary.select("term").toArrow()["term"].combine_chunks().sort()

        def index_terms(batches: Batches) -> Batches:
            for batch in batches:
                indices, offsets = _lookup_term_indices(batch["features"], terms)
                yield batch.set_column(
                    2, "features", pa.ListArray.from_arrays(offsets, indices)
                )

        table = map_batches(sample, index_terms, sample.schema).toArrow().sort_by("key")
        feature_lists = table["features"].combine_chunks()
        examples = Examples(
            feature_lists.flatten().to_numpy(),
            lengths_to_offsets(feature_lists.value_lengths()),
            table["label"].to_numpy(),
        )
        fm = FactorizationMachine.fit(examples, len(terms), fitting)
        nonzero = np.flatnonzero((fm.weights != 0) | fm.factors.any(axis=0))
        return cls(
            terms.take(nonzero),
            FactorizationMachine(fm.bias, fm.weights[nonzero], fm.factors[:, nonzero]),
        )

    def score(self) -> Column:
        """Return the probability that the full `text` is toxic. A null or empty text gets the bias-only score.

        Texts are never split, and each needs about 30 times its size in worker memory. Duplicate rows are scored
        individually, and empty input produces no scores.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def score_block(texts: pa.Array) -> pa.Array:
            indices, offsets = _lookup_term_indices(
                hashed_terms(texts), broadcast_model.value.terms
            )
            return pa.array(
                broadcast_model.value.machine.predict(indices, np.diff(offsets))[0]
            )

        return apply_text_udf(score_block, "double")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all their columns. The score depends only on `text`."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, model.score())
        .filter(F.col(score_col) < threshold)
        .drop(score_col)
    )


def hashed_terms(texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    words = Words.of(split_bytes(_PUNCTUATION_TO_SPACE[data], offsets, pa.string()))
    encoded = words.values.dictionary_encode()
    vocabulary = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
    stems = pc.utf8_slice_codeunits(vocabulary, 0, STEM_CHARS).dictionary_encode()
    word_hashes, stem_hashes = (
        hashes[encoded.indices]
        for hashes in (
            _hash_terms(vocabulary),
            _hash_terms(stems.dictionary)[stems.indices],
        )
    )
    pairs = np.sort(
        np.concatenate(
            [
                words.owners << 32 | word_hashes,
                (words.owners << 32 | stem_hashes)[stem_hashes != word_hashes],
            ]
        )
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), pairs.astype(np.int32)
    )


def _hash_terms(terms: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh32_intdigest, terms.cast(pa.binary()).to_numpy(False)),
        np.int64,
        len(terms),
    )


def _lookup_term_indices(
    hashes: pa.ListArray, terms: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each hash in `terms`, dropping out-of-vocabulary hashes, and the per-row offsets."""
    indices = pc.index_in(hashes.flatten(), terms)
    offsets = lengths_to_offsets(to_numpy_mask(indices.is_valid()))[
        lengths_to_offsets(hashes.value_lengths().to_numpy())
    ]
    return indices.drop_null().to_numpy(), offsets
