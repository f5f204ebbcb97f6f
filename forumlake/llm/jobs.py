"""Jobs over a folder of tables: each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import byte_bpe, chat_trees, embedding_links, exact_search, language_model, line_dedup, mixing
from forumlake.llm import quality_classifier, quality_rules, simhash, source_divergence, toxicity, whitening
from forumlake.llm.labels import fold, labelled
from forumlake.sources.tables import read_table

#: Scores from which a document counts as good, or as toxic.
THRESHOLD = 0.7


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate vectors with equal labels: links, groups and the vector of each group to keep."""
    return embedding_links.near_duplicates(read_table(spark, data_dir, "embeddings"), least=0.93)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is under a language model of six sevenths of them."""
    return language_model.score_documents(read_table(spark, data_dir, "documents"), fold(F.col("doc_id"), 7) == 2)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate documents by fingerprints of four-word shingles, at most 4 of 64 bits apart."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents are trained on: sources evened out as far as two passes over each allow."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.mix(docs, mixing.plan_mixture(docs, most_passes=2.0)).drop("text")


def _scored(scores: DataFrame, held_out_fold: tuple[int, int]) -> DataFrame:
    folds, held_out = held_out_fold
    return scores.select(
        "doc_id", (fold(F.col("doc_id"), folds) == held_out).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the labels outside one fold of three."""
    labels = labelled(read_table(spark, data_dir, "labels"), "toxic", folds=3, held_out=1)
    return _scored(toxicity.score_toxicity(read_table(spark, data_dir, "documents"), labels), (3, 1))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line repeats up to a few edits."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs)


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of each document's byte-level BPE tokens and of what they decode to.

    ``tokenizer`` is a rank file or its folder, by default the one TOKENIZER_DIR names.
    """
    ranks = byte_bpe.load_ranks(tokenizer or os.environ["TOKENIZER_DIR"])
    return byte_bpe.digest_round_trip(byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's counts and the verdict of fixed limits and learned rules."""
    labels = labelled(read_table(spark, data_dir, "labels"), "quality")
    return quality_rules.judge(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each document, learned from the labels outside one fold of four."""
    labels = labelled(read_table(spark, data_dir, "labels"), "quality", folds=4, held_out=2)
    return _scored(quality_classifier.score_quality(read_table(spark, data_dir, "documents"), labels, ["doc_id"]), (4, 2))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: digests of the turns and of the text to learn from."""
    chats = chat_trees.format_trees(chat_trees.as_trees(turns))
    said = F.array_join(F.transform(chat_trees.read_back(F.col("formatted")), lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    both = chats.select("*", said.alias("said"), chat_trees.learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    return both.select(
        F.col("tree").alias("conv_id"), "n_turns", F.sha2("said", 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def source_vocabularies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the words of each source are from those of other sources and of its language, and by which terms."""
    return source_divergence.source_divergence(read_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector along the 16 main axes of all distinct ones, with unit variance on each."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"), components=16)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector the 20 others with the largest inner products."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_search.top_matches(vectors, vectors.where("vec_id % 20 = 0"), k=20)
