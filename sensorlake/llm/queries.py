"""The text operators, each applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.curriculum import cycled_schedule, plan_mix
from sensorlake.llm.decontamination import find_items
from sensorlake.llm.fingerprints import near_copy_groups
from sensorlake.llm.language_profiles import language_of, learn_profiles
from sensorlake.llm.ngram_model import score_texts
from sensorlake.llm.quality_rules import first_rule, measures, text_counts, train_rules
from sensorlake.llm.repeated_bytes import remove_repeated_bytes
from sensorlake.llm.sentence_spans import remove_repeated_passages
from sensorlake.llm.token_counts import lines, section_tokens
from sensorlake.llm.tokenizer_alignment import align_tokens
from sensorlake.llm.toxicity import toxicity_score, train_toxicity
from sensorlake.session import materialize
from sensorlake.sources.tables import read_table


def fold(doc_id: Column) -> Column:
    """One of five folds of the documents, by a checksum of the id as text; null counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its tokens, and how many of them each of its lines holds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counted = docs.select("doc_id", section_tokens(lines(F.col("text"))).alias("tokens"))
    return counted.select(
        "doc_id", F.col("tokens.total").alias("n_tokens"), F.col("tokens.sections").alias("line_tokens")
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many words stand in benchmark passages, and which items those come from."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    found = F.col("benchmark")
    return find_items(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        found["words"].alias("n_words"),
        found["hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        (found["hit"] > 0).alias("contaminated"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the log10 probability of its text under a model learned from four of five folds."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    scored = score_texts(docs, fold(F.col("doc_id")) != 1)
    return scored.select(
        "doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its text without passages that stand elsewhere already, and the number of words cut."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return remove_repeated_passages(docs).select("doc_id", "removed_words", "text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many of its words the training mix takes, and when; in training order."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    plan = plan_mix(docs, cycled_schedule(docs)).select("row.doc_id", "mix.*")
    return plan.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: counts of its words, symbols and repeats, and whether rules on them keep it.

    Texts of under ten words or with over a fifth of repeated words always fail. The other
    rules are learned from the labelled documents; ``failed_rule`` is the first that holds.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    counted = materialize(docs.select("doc_id", text_counts(F.col("text")).alias("counts")), "text-counts")
    measured = counted.withColumn("measures", measures(F.col("counts")))
    rules = train_rules(measured, read_table(spark, data_dir, "labels", ["doc_id", "quality"]))
    words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    return measured.select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "counts.n_symbols",
        "counts.n_dup_lines",
        "counts.n_repeat_words",
        ((words < 10) | (100 * repeated > 20 * words)).alias("base_failed"),
        first_rule(rules, F.col("measures")).alias("failed_rule"),
    ).select(
        *("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"),
        (~F.col("base_failed") & F.col("failed_rule").isNull()).alias("kept"),
        "failed_rule",
    )


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how many bytes stand in long strings found elsewhere too, and a digest of the rest."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    repeats = F.col("repeats")
    return remove_repeated_bytes(docs).select(
        "doc_id",
        (F.length(repeats["kept"]) + repeats["removed"]).alias("n_bytes"),
        repeats["removed"].alias("n_removed"),
        repeats["places"].alias("n_spans"),
        F.sha2(repeats["kept"], 256).alias("kept_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how likely its text is toxic. Labels of one fold are held out from training."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "toxic"])
    network = train_toxicity(docs, labels.where(fold(F.col("doc_id")) != 0))
    return docs.select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), toxicity_score(network)("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: its fingerprint in hexadecimal digits, and the least id among its near-copies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return near_copy_groups(docs).select("doc_id", digits.alias("fingerprint"), "component_id")


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: how the tokens of a byte-level and a word-piece tokenizer lie to each other."""
    return align_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document: the language of its text. One fold of the documents is held out from learning."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    held_out = fold(F.col("doc_id")) == 0
    found = language_of(learn_profiles(docs.where(~held_out)), F.col("text")).alias("found")
    return docs.select("doc_id", held_out.alias("held_out"), found).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
