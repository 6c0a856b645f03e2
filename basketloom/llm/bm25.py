"""Fixed-point BM25 (Robertson and Zaragoza, 2009): exact scores from text, and upper bounds from signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.llm.ragged import lengths_to_offsets, concat_ranges, run_starts
from basketloom.llm.signatures import LEVELS, Shard, TermCounts, hash_terms

# Batch sizes: queries and query terms per upper-bound batch, and terms per exact-scoring batch.
GROUP_QUERIES = 64
GROUP_TERMS = 2048
SCORING_TERMS = 2**19


@dataclass(frozen=True)
class Bm25:
    """BM25 model over `n_docs` non-empty documents and `n_terms` term occurrences. k1 is in tenths, b in percent."""

    n_docs: int
    n_terms: int
    k1: int = 12
    b: int = 25

    def weight(self, doc_freq: Column) -> Column:
        """Return a term's inverse document frequency (IDF), in thousandths."""
        return F.floor(1000 * F.ln(F.lit(2 * self.n_docs + 2) / (2 * doc_freq + 1)))

    def length_factors(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return each document's length normalization factor, in percent."""
        return (
            100
            - self.b
            + self.b * self.n_docs * doc_lengths.astype(object) // self.n_terms
        ).astype(np.int64)

    def saturation(
        self, term_freqs: np.ndarray, length_factors: np.ndarray
    ) -> np.ndarray:
        """Return the saturated term frequencies, in millionths. The result is non-decreasing in `term_freqs`."""
        return (
            10**9
            * term_freqs
            // np.maximum(1000 * term_freqs + self.k1 * length_factors, 1)
        )


@dataclass(frozen=True)
class QueryBlock:
    """Weighted queries in CSR layout. Query `i`'s `terms` and `weights` start at `offsets[i]`; terms index `spellings`."""

    model: Bm25
    numbers: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    spellings: pa.Array
    hashes: np.ndarray

    @classmethod
    def of(cls, model: Bm25, postings: pa.Table) -> QueryBlock:
        """Build a block from rows of `query`, `term` and `weight`, where the weight includes query term frequency."""
        postings = postings.sort_by("query")
        query_ids = postings["query"].to_numpy()
        encoded = postings["term"].combine_chunks().dictionary_encode()
        starts = run_starts(query_ids)
        weights = postings["weight"].to_numpy()
        offsets = np.append(starts, len(query_ids))
        terms = encoded.indices.to_numpy()
        return cls(
            model,
            query_ids[starts],
            offsets,
            terms,
            weights,
            encoded.dictionary,
            hash_terms(encoded.dictionary),
        )

    def bounds(self, shard: Shard) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and its query-by-document matrix of score upper bounds.

        Each presence level adds the weighted sum of its bitmaps, multiplied by the saturation gain of its maximum
        term frequency over the previous level's. Term frequencies are capped at the document length.
        """
        length_factors = self.model.length_factors(shard.lengths)
        max_freqs = [
            *(np.minimum(threshold - 1, shard.lengths) for threshold in LEVELS),
            shard.lengths,
        ]
        gains = np.diff(
            [
                self.model.saturation(term_freqs, length_factors)
                for term_freqs in max_freqs
            ],
            axis=0,
        )
        for query_start in range(0, len(self.numbers), GROUP_QUERIES):
            offsets = self.offsets[query_start : query_start + GROUP_QUERIES + 1]
            upper_bounds = np.zeros((len(offsets) - 1, len(shard.keys)), np.int64)
            for term_start in range(offsets[0], offsets[-1], GROUP_TERMS):
                positions = np.arange(
                    term_start, min(term_start + GROUP_TERMS, offsets[-1])
                )
                terms, term_indices = np.unique(
                    self.terms[positions], return_inverse=True
                )
                weights = np.zeros((len(terms), len(upper_bounds)))
                weights[
                    term_indices, np.searchsorted(offsets, positions, side="right") - 1
                ] = self.weights[positions]
                for gain, (present, bitmaps) in zip(
                    gains, shard.presence(self.hashes[terms])
                ):
                    upper_bounds += (weights[present].T @ bitmaps.astype(float)).astype(
                        np.int64
                    ) * gain
            yield slice(query_start, query_start + len(upper_bounds)), upper_bounds

    def scores(
        self, texts: pa.Array, doc_indices: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return the exact score of each (document, query) pair, given as indices into `texts` and this block."""
        term_counts = TermCounts.of(texts)
        doc_term_keys = np.append(
            term_counts.owners << 32 | term_counts.terms, np.iinfo(np.int64).max
        )
        term_freqs = np.append(term_counts.counts, 0)
        length_factors = self.model.length_factors(term_counts.lengths)
        doc_term_ids = (
            pc.index_in(self.spellings, term_counts.spellings)
            .fill_null(len(term_counts.spellings))
            .to_numpy()
        )
        query_sizes = np.diff(self.offsets)[query_indices]
        scores = np.zeros(len(query_indices), np.int64)
        for start, stop in pairwise(
            [
                *run_starts(lengths_to_offsets(query_sizes)[:-1] // SCORING_TERMS),
                len(query_indices),
            ]
        ):
            positions = concat_ranges(
                self.offsets[query_indices[start:stop]], query_sizes[start:stop]
            )
            batch_docs = doc_indices[start:stop]
            batch_docs = batch_docs.astype(np.int64).repeat(query_sizes[start:stop])
            lookup_keys = batch_docs << 32 | doc_term_ids[self.terms[positions]]
            key_indices = np.searchsorted(doc_term_keys, lookup_keys)
            saturated_freqs = self.model.saturation(
                term_freqs[key_indices] * (doc_term_keys[key_indices] == lookup_keys),
                length_factors[batch_docs],
            )
            scores[start:stop] = np.add.reduceat(
                self.weights[positions] * saturated_freqs,
                lengths_to_offsets(query_sizes[start:stop])[:-1],
            )
        return scores
