"""Generate and modify production-scale source tables for testing loads."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from stagewright.functions.seeded import random_hex, random_text
from stagewright.jobs.export import Export, union_star_tables
from stagewright.operators.sampling import KeySample
from stagewright.operators.schema import union_with_label
from stagewright.plans import lookalike, seeding
from stagewright.plans.inventory import count_table_rows
from stagewright.star import DICT1, DICT2, FACTS, TABLES
from stagewright.stores.dataset import Dataset

EXPORTED_AT = datetime(2024, 3, 1)
CHANGED_AT = datetime(2024, 3, 1, 12)
CHANGED_SHARES = {
    DICT1.name: Fraction(1, 2),
    DICT2.name: Fraction(1, 2),
    FACTS.name: Fraction(3, 10),
}


def setup_datasets(
    spark: SparkSession, folder: str, at: datetime = EXPORTED_AT, seed: int = 0
) -> DataFrame:
    """Create a source and an empty stage, and seed the source with as many facts as the export."""
    source = Dataset.scratch(spark, "source")
    stage = Dataset.scratch(spark, "stage")
    seeding.set_up(
        source, stage, Export(spark, folder).read(FACTS.name).count(), at, seed
    )
    return union_star_tables({table: source.read(table.name) for table in TABLES})


def populate_source(
    spark: SparkSession, folder: str, at: datetime = EXPORTED_AT, seed: int = 0
) -> DataFrame:
    """Repopulate each source table with the same number of synthetic rows and return them."""
    source = Export(spark, folder).source_copy()
    seeding.populate(source, count_table_rows(source), at, seed)
    return union_star_tables({table: source.read(table.name) for table in TABLES})


def modify_source(
    spark: SparkSession, folder: str, at: datetime = CHANGED_AT, seed: int = 0
) -> DataFrame:
    """Update 50% of each dimension and 30% of the facts; return all rows with a `changed` flag."""
    source = Export(spark, folder).source_copy()
    row_counts = count_table_rows(source)
    update_counts = {
        name: int(count * CHANGED_SHARES[name]) for name, count in row_counts.items()
    }
    changes = seeding.modify(source, update_counts, at, seed, row_counts)
    flagged = {
        t: source.read(t.name).withColumn("changed", changes[t.name].picked)
        for t in TABLES
    }
    return union_star_tables(flagged, "changed")


def populate_star(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate a source the size of the export and report each table's row count and key range."""
    source = Dataset.scratch(spark, "source")
    for table in TABLES:
        source.declare(table.name, table.schema, table.comment)
    seeding.populate(
        source, count_table_rows(Export(spark, folder).source()), seed=seed
    )
    keys = {
        table.name: source.read(table.name).select(*table.key).toDF("key")
        for table in TABLES
    }
    agg_exprs = (
        F.count("*").alias("row_count"),
        F.min("key").alias("first_key"),
        F.max("key").alias("last_key"),
    )
    return union_with_label({name: df.agg(*agg_exprs) for name, df in keys.items()})


def modify_sample(
    spark: SparkSession, folder: str, at: datetime = CHANGED_AT, seed: int = 0
) -> DataFrame:
    """Apply one small, default-sized transaction to the source and return the changed rows."""
    source = Export(spark, folder).source_copy()
    changes = seeding.modify(source, at=at, seed=seed)
    return union_star_tables(
        {t: source.read(t.name).filter(changes[t.name].picked) for t in TABLES}
    )


def generate_dimension(
    spark: SparkSession, folder: str, at: datetime = EXPORTED_AT
) -> DataFrame:
    """Generate a dimension of labelled entries with the same row count as the exported `DICT1`."""
    row_count = Export(spark, folder).read(DICT1.name).count()
    return seeding.generated_entries(spark, DICT1, range(1, row_count + 1), at)


def generate_fact(
    spark: SparkSession, folder: str, at: datetime = EXPORTED_AT, seed: int = 0
) -> DataFrame:
    """Generate facts with uniformly distributed foreign keys, using the export's table sizes."""
    row_counts = count_table_rows(Export(spark, folder).source())
    key_ranges = {table: range(1, row_counts[table.name] + 1) for table in TABLES}
    comments = random_hex(f"{seed}:comments", col("id"))
    return seeding.generated_facts(spark, key_ranges, comments, at, seed)


def assign_foreign_keys(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return the facts with both foreign keys resampled from existing keys, removing skew."""
    export = Export(spark, folder)
    facts_df = export.read(FACTS.name)
    return seeding.with_new_parents(facts_df, FACTS, export.source(), str(seed)).select(
        FACTS.columns
    )


def generate_text(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return the facts with each comment masked by random text of the same length."""
    masked_comments = random_text(length("comments"), f"{seed}:comments", col("id"))
    return (
        Export(spark, folder).read(FACTS.name).withColumn("comments", masked_comments)
    )


def sample_keys(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Return two exact-size samples of fact keys: 'fixed' (300 keys) and 'share' (30%)."""
    facts_df = Export(spark, folder).read(FACTS.name)
    row_count = facts_df.count()
    sample_sizes = {
        "fixed": seeding.CHANGED_ROWS[FACTS.name],
        "share": int(row_count * CHANGED_SHARES[FACTS.name]),
    }
    samples = {
        name: KeySample.of(
            facts_df, FACTS.key, size, f"{seed}:{name}", row_count
        ).numbered()
        for name, size in sample_sizes.items()
    }
    return union_with_label(samples, "sample_name")


def populate_like_source(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Write and return synthetic facts matching the source's row count and distributions."""
    distributions = Dataset.scratch(spark, "learned")
    target = Dataset.scratch(spark, "source")
    lookalike.learn_fact_distributions(
        Export(spark, folder).read(FACTS.name), distributions
    )
    target.replace(FACTS.name, lookalike.generate_facts(distributions, seed=seed))
    return target.read(FACTS.name)
