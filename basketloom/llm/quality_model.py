"""Score text quality by applying `gated_attention` over all `passages` of each text.

The network is trained on a bounded sample of labelled documents and has a fixed size of about 4 MB. It is broadcast,
so scoring requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.llm.frames import unique_column_name
from basketloom.llm.gated_attention import GatedAttentionNetwork, TrainingConfig
from basketloom.llm.passages import PACKED_BAG_TYPE, Bags, passage_texts
from basketloom.llm.ragged import lengths_to_offsets
from basketloom.llm.samples import sample_labelled_docs
from basketloom.llm.workers import apply_text_udf

# Training sample limits: number of labelled rows, and total number of passages across those rows.
SAMPLE_ROWS = 10_000
SAMPLE_PASSAGES = 2**18
THRESHOLD = 0.3
BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class QualityModel:
    """A trained, picklable quality classifier. Scores depend only on the text."""

    network: GatedAttentionNetwork

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        sample_passages: int = SAMPLE_PASSAGES,
        training: TrainingConfig = TrainingConfig(),
    ) -> QualityModel:
        """Train on the full texts that `sample_labelled_docs` draws using `labels` (`doc_id`, `quality`).

        Labels with a null id or a value other than 0 or 1 are ignored, and an id with both labels is positive.
        Duplicate rows count once. Unless both classes are present, all texts get the same score: 0.5 with no labels,
        otherwise at most 0.17 or at least 0.83. Extra columns in either DataFrame are ignored.
        """
        bags = apply_text_udf(
            lambda texts: Bags.of(texts).packed(), PACKED_BAG_TYPE, BLOCK_BYTES
        )
        size_sql = "length(features.n_words)"
        sample_df = sample_labelled_docs(
            docs,
            labels,
            "quality",
            bags,
            size_sql,
            sample_rows,
            sample_passages,
            training.seed,
        )
        rows = sample_df.toArrow().sort_by("key")
        return cls(
            GatedAttentionNetwork.fit(
                Bags.unpacked(rows["features"].combine_chunks()),
                rows["label"].to_numpy(),
                training,
            )
        )

    def score(self) -> Column:
        """Return the probability, from 0 to 1, that `text` as a whole is high quality.

        A null or empty text is treated as one passage with no words. Long texts are not truncated, and need about 40x
        their size in worker memory. Duplicate rows are all scored, and empty input produces no scores.
        """
        network_broadcast = SparkSession.active().sparkContext.broadcast(self.network)

        def score_block(texts: pa.Array) -> pa.Array:
            return pa.array(network_broadcast.value.read(Bags.of(texts)).probabilities)

        return apply_text_udf(score_block, "double", BLOCK_BYTES)

    def attention(self) -> Column:
        """Explain a score with an ordered array of each `passage` and its attention `weight`. Weights sum to 1."""
        network_broadcast = SparkSession.active().sparkContext.broadcast(self.network)

        def compute_attention(texts: pa.Array) -> pa.Array:
            bags = Bags.of(texts)
            fields = [passage_texts(texts), network_broadcast.value.read(bags).weights]
            passages = pa.StructArray.from_arrays(fields, ["passage", "weight"])
            return pa.ListArray.from_arrays(lengths_to_offsets(bags.sizes), passages)

        return apply_text_udf(
            compute_attention,
            "array<struct<passage: string, weight: double>>",
            BLOCK_BYTES,
        )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score at least `threshold`, preserving all input columns regardless of their names."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, model.score())
        .filter(F.col(score_col) >= threshold)
        .drop(score_col)
    )
