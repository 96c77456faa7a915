"""Jobs over the tables of a text corpus: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.llm import (
    bpe, exact_dedup, html_text, language_id, language_model, near_dedup, packing, quality, token_files, toxicity, wordpiece,
)
from martlet.llm.staging import tokenizer_file
from martlet.session import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bpe_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))
    return coded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place every document, cut where longer than a sequence, into as few sequences as possible."""
    return packed_sequences(_table(spark, tables_dir, "documents"))


def packed_sequences(docs: DataFrame) -> DataFrame:
    """The pieces of ``docs`` with their sequences; ids are kept as a checksum."""
    pieces = packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return wordpiece.count_pieces(docs, tokenizer_file("word_bpe_49k.json")).drop("text")


def token_files_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents as ORC files and read place, length and checksum back."""
    path = fresh_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    rows = token_files.read_token_files(spark, path)
    return rows.withColumn("ids_crc32", F.crc32(token_files.packed_ids("ids"))).drop("ids")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays for every document of the corpus, equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def _id_checksum(parts: int):
    """Remainder of the checksum of a document's id, which sets documents apart from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def predict_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _id_checksum(4) == 2)
    content = language_id.sample_training_text(docs.where("not held_out"))
    return language_id.predict(docs, content).select("doc_id", "held_out", "lang_pred", "score", "accepted")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").withColumn("held_out", _id_checksum(5) == 0)
    labels = _table(spark, tables_dir, "labels").where(_id_checksum(5) != 0)
    scored = toxicity.margins(docs, toxicity.fit_toxicity(docs, labels))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rules and learned verdict for every document."""
    docs = _table(spark, tables_dir, "documents")
    model = quality.fit_quality(docs, _table(spark, tables_dir, "labels"))
    return quality.judge(docs, model).select("doc_id", *quality.COUNTS, "base_failed", "probability", "kept")


def extract_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract(_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that every document belongs to."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def score_by_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, by a model learned from nine tenths of them."""
    docs = _table(spark, tables_dir, "documents")
    scored = language_model.score_documents(docs, _id_checksum(10) != 0)
    return scored.withColumn("held_out", ~F.col("learned")).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
