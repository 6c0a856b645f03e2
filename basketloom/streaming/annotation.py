"""Label reviews incrementally as they arrive, for example on an hourly schedule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketloom.plans.reviews.annotate import OUTCOME_COLUMNS, Annotator
from basketloom.sources.key_index import KeyIndex
from basketloom.sources.storage import Folder, stage
from basketloom.sources.tables import create_empty_df
from basketloom.streaming.batches import run_available

LABELS_SCHEMA = """
    review_id bigint, review string, failure string, attempts int, category string, subcategory string,
    tags array<string>, batch string, accepted boolean"""


class ReviewStream:
    """Appends the outcome of each new review to `<folder>/labels/batch=<name>/accepted=<true or false>`."""

    def __init__(self, spark: SparkSession, annotator: Annotator, folder: str):
        self._spark = spark
        self._annotator = annotator
        self._folder = folder
        self._finished = KeyIndex(
            spark, f"{folder}/finished", "review_id bigint, batch string", "review_id"
        )

    def run(self, reviews: DataFrame) -> None:
        """Label the reviews that have arrived since the last run, then stop."""
        run_available(reviews, f"{self._folder}/checkpoint", self.apply)

    def apply(self, batch: DataFrame, name: str) -> None:
        """Label a micro-batch, skipping duplicate reviews. A retry reuses saved responses and overwrites its output."""
        unique_reviews = stage(batch.dropDuplicates(["review_id"]), "reviews").rows
        processed_ids = self._finished.look_up(
            unique_reviews.select("review_id")
        ).filter(F.col("batch") != name)
        new_reviews = unique_reviews.join(processed_ids, "review_id", "left_anti")
        labelled = self._annotator.label(
            new_reviews, f"{self._folder}/responses/batch={name}"
        )
        writer = labelled.select(
            "review_id", "review", "failure", *OUTCOME_COLUMNS
        ).write.partitionBy("accepted")
        writer.mode("overwrite").parquet(f"{self._folder}/labels/batch={name}")
        self._finished.add(new_reviews.select("review_id", F.lit(name).alias("batch")))

    def labels(self) -> DataFrame:
        """Return the accepted and rejected reviews from all runs so far."""
        if not Folder(self._spark, self._folder).holds("labels"):
            return create_empty_df(self._spark, LABELS_SCHEMA)
        return self._spark.read.schema(LABELS_SCHEMA).parquet(f"{self._folder}/labels")
