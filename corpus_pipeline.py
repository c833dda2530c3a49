"""Prepare the training corpus: from raw documents to an ordered mix, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go on, with the
columns of ``documents``; the last one adds their training position. :func:`run` writes each
stage's result before the next one starts, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.curriculum import cycled_schedule, mix_documents
from sensorlake.llm.decontamination import remove_items
from sensorlake.llm.fingerprints import drop_near_copies
from sensorlake.llm.sentence_spans import remove_repeated_passages
from sensorlake.llm.toxicity import toxicity_score, train_toxicity
from sensorlake.session import materialize
from sensorlake.sources.tables import read_table


def _with_text_lengths(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` in the columns of ``before``, with ``n_chars`` set to the length of the shortened text."""
    if "n_chars" in before.columns:
        kind = before.schema["n_chars"].dataType
        after = after.withColumn("n_chars", F.length("text").cast(kind))
    return after.select(*[F.col(f"`{c}`") for c in before.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on the labelled documents, takes for toxic."""
    labelled = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    network = train_toxicity(labelled, read_table(spark, data_dir, "labels"))
    return docs.where(toxicity_score(network)("text") < 0.5)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere already; documents of which nothing is left go."""
    # The count of cut words has the name of a column that the documents may have as well.
    cut = remove_repeated_passages(docs.withColumnRenamed("removed_words", "_own_removed_words"))
    left = cut.where((F.col("removed_words") == 0) | F.col("text").rlike(r"\S")).drop("removed_words")
    return _with_text_lengths(docs, left.withColumnRenamed("_own_removed_words", "removed_words"))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items; documents that mostly consist of them go."""
    return _with_text_lengths(docs, remove_items(docs, read_table(spark, data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents for training, each source by its weight over time; some are repeated or left out."""
    return mix_documents(docs, cycled_schedule(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", cut_benchmark_passages),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole pipeline over the table ``documents`` of a folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
