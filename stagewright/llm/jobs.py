"""Jobs that run each operator with its production settings on a full table in a corpus folder.

Every job takes `(spark, folder)` and returns a DataFrame. The folder is never modified and contains:

- `documents.parquet`: `doc_id`, `text`, `lang`, `source`, `n_chars`
- `pages.parquet`: `page_id`, `url`, `html`
- `embeddings.parquet`: `vec_id`, `embedding`

When an operator's output is as large as its input, the job returns digests that can be used to
compare runs. `sql/` contains DuckDB reference queries for the results that can be expressed in SQL.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, length, sha2, size

from stagewright.llm import bpe, quality
from stagewright.llm.html_text import extract_main_text
from stagewright.llm.jaccard import similarity_groups
from stagewright.llm.language_model import score_documents
from stagewright.llm.licenses import scan_licenses
from stagewright.llm.neighbours import nearest_neighbours
from stagewright.llm.packing import pack_documents
from stagewright.llm.substrings import remove_duplicate_substrings


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def expected_sql(name: str) -> str:
    """Return the reference SQL that computes a job's result from the same tables without Spark."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics, failure bits and result under the standard policy."""
    metrics = quality.compute_quality_metrics(read_table(spark, folder, "documents"))
    base_failed = ~quality.BASE.keeps(col("failure_bits"))
    evaluated = quality.apply_policy(
        metrics.withColumn("base_failed", base_failed), quality.STANDARD
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    leading_cols = ["doc_id", *count_cols, "base_failed", "kept"]
    return evaluated.select(
        *leading_cols, *(name for name in evaluated.columns if name not in leading_cols)
    )


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram model built from all other documents."""
    return score_documents(read_table(spark, folder, "documents"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding with an id divisible by 100, excluding itself."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 100 = 0"), embeddings, k=10)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; return their spans and a digest of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    remaining_text = concat_ws(" ", quality.split_words(col("text")))
    digest = _sha256(remaining_text).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing markup and boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect licences that match a document's full text or one of its complete lines."""
    return scan_licenses(read_table(spark, folder, "documents"))


def bpe_round_trip(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load(vocabulary_path)
    texts = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe.decode(bpe.encode(texts, vocabulary), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _sha256(concat_ws(",", col("token_ids").cast("array<string>"))).alias(
            "ids_sha256"
        ),
        _sha256(col("text")).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by Jaccard similarity on three-word shingles, with a threshold of 0.9."""
    return similarity_groups(
        read_table(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


def mixture_packing(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences that match the corpus mixture; return the manifest."""
    documents = read_table(spark, folder, "documents")
    return piece_manifest(
        pack_documents(documents, bpe.Vocabulary.load(vocabulary_path))
    )


def piece_manifest(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the pieces from `pack_documents` with their token ids replaced by a checksum."""
    checksum = crc32("ids").alias("ids_crc32")
    placement_cols = ["doc_tokens", "sequence_id", "offset", "source"]
    return pieces.select(
        "doc_id", "start", "length", checksum, *placement_cols, *extra_cols
    )


def _sha256(text: Column) -> Column:
    return sha2(text.cast("binary"), 256)
