"""Quality-filter raw documents, deduplicate documents and passages, and pack training windows.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes `(spark, docs, sf_dir)`, where `docs` is the output of the previous stage and
`sf_dir` is the corpus directory. Every stage except the last preserves the columns of `docs`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from stagewright.llm.bpe import Vocabulary
from stagewright.llm.frames import materialize_parquet
from stagewright.llm.jaccard import drop_near_duplicates
from stagewright.llm.jobs import piece_manifest, read_table
from stagewright.llm.packing import pack_documents
from stagewright.llm.quality import STANDARD, filter_by_policy
from stagewright.llm.substrings import remove_duplicate_substrings
from stagewright.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the standard quality policy, including null and empty texts."""
    return filter_by_policy(docs, STANDARD)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents, keeping the smallest ID in each cluster.

    Documents are linked by Jaccard similarity over five-word shingles, with a threshold of 0.8.
    Null IDs sort last, and one copy of duplicate rows is kept. All documents without words are kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_duplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that also occur in a document with a smaller ID.

    Updates `n_chars` if present and drops documents whose words are all removed. Documents with no
    words removed, including null or empty ones, are unchanged.
    """
    # Nest the input columns in a struct to avoid name collisions with the deduplication output.
    row_struct = struct("*").withField("text", lit("")).alias("row")
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", row_struct), window=50
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_removed") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length.cast(docs.schema["n_chars"].dataType))
    filtered_df = deduped_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 1024-token windows using the corpus mixture, returning one row per piece.

    Null text is treated as empty, and a null source is treated as a separate source.
    """
    return piece_manifest(pack_documents(docs, Vocabulary.load(), window=1024), "ids")


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", deduplicate_documents),
    ("substring_dedup", remove_duplicate_passages),
    ("mixture_packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
