"""Training-data jobs over a folder of tables; each is a function of the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm.alignment import align_tokens
from stratus.llm.archives import read_archives, resolve_revisits, write_archives
from stratus.llm.fingerprints import as_text, fingerprint, likeness, with_next_row
from stratus.llm.jaccard_join import jaccard_groups
from stratus.llm.language_id import fit_language_id, identify_languages
from stratus.llm.language_model import score_documents
from stratus.llm.neighbours import nearest_neighbours
from stratus.llm.packing import pack_documents
from stratus.llm.phrases import collocations
from stratus.llm.pieces import encode_pieces, read_model
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.token_counts import count_tokens
from stratus.llm.tokens import read_tokenizer
from stratus.llm.toxicity import fit_toxicity, score_toxicity
from stratus.session import new_run_dir

#: Documents whose quality score is below this are judged to be of poor quality.
QUALITY_THRESHOLD = 0.3
#: Documents whose toxicity is at least this are judged to be toxic.
TOXICITY_THRESHOLD = 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """A fixed assignment of documents to folds, for holding some out of learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives that hold equal payloads once, and describe the records read back."""
    path = new_run_dir(spark, "archives") + "/warc"
    write_archives(_table(spark, folder, "pages"), path)
    return resolve_revisits(read_archives(spark, path))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place the tokens of all documents in training sequences of at most 4,096."""
    return pack_documents(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the tokens of all documents and mark those over 512."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the quality of all documents; a fifth of them is held out of learning to measure the scores on."""
    documents = _table(spark, folder, "documents")
    weights = fit_quality(documents, _table(spark, folder, "labels"), _fold(5) != 0)
    return score_quality(documents.select("doc_id", "text"), weights).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents; a quarter of them is held out of learning."""
    documents = _table(spark, folder, "documents")
    net = fit_language_id(documents, _fold(4) != 2)
    return identify_languages(documents.select("doc_id", "text"), net).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint all documents, and each with its second half replaced by the next document's beginning.

    The likeness of the two shows how far an edit moves a fingerprint; that to the next document, how far
    apart unrelated texts are.
    """
    documents = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = with_next_row(documents.withColumn("codes", fingerprint(F.col("text"))), "doc_id", ["text", "codes"])
    length = F.length("text")
    replaced = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - replaced), F.substring("next_text", F.lit(1), replaced))
    pairs = pairs.select("doc_id", length.cast("long").alias("n_chars"), "codes", "next_codes", edited.alias("edited"))
    return pairs.withColumn("edited_codes", fingerprint(F.col("edited"))).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text("codes").alias("fingerprint"),
        as_text("edited_codes").alias("edited_fingerprint"), likeness("codes", "edited_codes").alias("near_edited"),
        likeness("codes", "next_codes").alias("near_next"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, among all."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents that share at least three quarters of their five-word shingles."""
    return jaccard_groups(spark, _table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely all documents are under a model learnt from four fifths of them."""
    scored = score_documents(spark, _table(spark, folder, "documents"), _fold(5) != 1)
    return scored.select("doc_id", (_fold(5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents as vocabulary pieces, and decode them to see that each text comes back."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    model = read_model(_tokenizer("piece_bpe_32k.model"))
    return encode_pieces(documents, model)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language in all documents that most belong together."""
    return collocations(spark, _table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Line up the tokens of a byte-level tokenizer and of a piece vocabulary in all documents."""
    return align_tokens(spark, _table(spark, folder, "documents"), read_tokenizer(_tokenizer("byte_bpe_50k.json")),
                        read_model(_tokenizer("piece_bpe_32k.model")))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of all documents; a fifth of them is held out of learning to measure the scores on."""
    documents = _table(spark, folder, "documents")
    net = fit_toxicity(documents, _table(spark, folder, "labels"), _fold(5) != 0)
    return score_toxicity(documents.select("doc_id", "text"), net).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"))
