"""Detect licences by looking up digests of canonicalized text.

The canonical form follows the SPDX matching guidelines: it ignores case, whitespace, punctuation,
comment markers, list numbers, copyright lines and spelling variants. A document's full text is
looked up to find licence files, and each complete line to find notices. There is no partial
matching, so a licence with a changed word, or prose about a licence, is not detected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_prepend,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    length,
    lit,
    lower,
    map_from_arrays,
    monotonically_increasing_id,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    struct,
    substr,
    transform,
    unhex,
    url_decode,
    when,
)

from stagewright.functions.literals import column as named
from stagewright.functions.literals import create_local_df
from stagewright.llm.frames import materialize_parquet
from stagewright.llm.license_texts import LICENSES, RIGHTS_RESERVED, iter_license_texts

# Ordered from least to most restrictive. Unlisted categories rank as more restrictive than all of these.
CATEGORIES = ("public_domain", "permissive", "copyleft", "noncommercial", "proprietary")

# Substring replacements for equivalent spellings. Both sides of the join are normalized the same
# way, so the result does not need to be a real word.
SPELLING_VARIANTS = (
    ("artefact", "artifact"),
    ("calibre", "caliber"),
    ("centre", "center"),
    ("copyrightowner", "copyrightholder"),
    ("dgement", "dgment"),
    ("favour", "favor"),
    ("https", "http"),
    ("labour", "labor"),
    ("licenc", "licens"),
    ("ll", "l"),
    ("logue", "log"),
    ("offence", "offense"),
    ("practis", "practic"),
    ("programme", "program"),
    ("whilst", "while"),
    ("z", "s"),
)

# Patterns for copyright lines (with a symbol or a year) and list numbers, applied to lowercased text.
_LINE_PREFIX = r"^[^\p{L}\p{N}©]*?"
_COPYRIGHT = (
    _LINE_PREFIX
    + r"(?:copyright\W*?(?:\(c\)|©|\d{4}|[\[<{](?:year|yyyy))|©|\(c\)\s*\d{4})"
)
_LIST_NUMBER = _LINE_PREFIX + r"(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)]\s"
# Common notice prefixes, matched after whitespace has been removed.
_NOTICE_OPENING = (
    "^(?:(?:this|the)(?:article|code|content|document|file|library|program|project|software|text"
    "|work)is)?(?:available|distributed|licensed|provided|published|released)under"
    "(?:thetermsof)?(?:the|an?(?=cc|creative|mit|bsd))?"
)
_RIGHTS_RESERVED_PHRASE = "all rights reserved"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the bundled catalogue with columns `license`, `category` and `text`."""
    return create_local_df(
        spark,
        list(iter_license_texts()),
        "license string, category string, text string",
    )


def read_catalogue(
    spark: SparkSession, folder: str, categories: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a catalogue from a folder with one licence per file, such as the SPDX plain-text files.

    The licence id is the file name without `.txt`. Its category comes from `categories`, falling
    back to the bundled licence of the same name and then to "unreviewed", the most restrictive.
    Union the result with `known_licenses` to also detect one-line notices.
    """
    category_by_id = {
        name: category for name, (category, _, _) in LICENSES.items()
    } | dict(categories or {})
    category_map = map_from_arrays(
        lit(list(category_by_id)), lit(list(category_by_id.values()))
    )
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    license_id = regexp_replace(url_decode(escaped_name), r"\.txt$", "")
    base_id = regexp_replace(license_id, "-(only|or-later)$", "")
    category = coalesce(
        category_map[license_id], category_map[base_id], lit("unreviewed")
    )
    files = spark.read.text(folder, wholetext=True)
    return files.select(license_id, category, "value").toDF(
        "license", "category", "text"
    )


def scan_licenses(
    documents: DataFrame,
    catalogue: DataFrame | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `licenses`, `category` and `is_license_text` for each input row.

    `licenses` is the sorted list of `catalogue` licences that match the full text or a complete
    line; `is_license_text` is true for a full-text match. `category` is the most restrictive
    matched category, or null. "All rights reserved" is reported only if no other licence matches.

    A null or blank text has no licence. Ids are passed through, so they may be null or duplicated.
    Other columns are ignored, as are catalogue rows without a licence or a text.
    """
    catalogue = (
        known_licenses(documents.sparkSession) if catalogue is None else catalogue
    )
    rank = coalesce(array_position(lit(list(CATEGORIES)), col("category")), lit(0))
    entry = struct(
        pmod(rank - 1, len(CATEGORIES) + 1).alias("rank"), "category", "license"
    )
    digest_lookup = materialize_parquet(
        catalogue.withColumn(
            "canonical", _canonicalize_full_text(_normalize_lines(col("text")))
        )
        .filter("canonical != '' AND license IS NOT NULL")
        .groupBy(_digest(col("canonical")).alias("digest"))
        .agg(
            collect_set(entry).alias("entries"),
            F.max(length("canonical")).alias("length"),
        )
    )
    lengths = digest_lookup.agg(collect_set("length")).first()[0]

    # An exact match requires equal length, so prefilter to avoid hashing and shuffling most lines.
    lines = col("lines")
    canonical_texts = array_prepend(
        transform(lines, _normalize_wording), _canonicalize_full_text(lines)
    )
    digests = transform(
        canonical_texts, lambda text: when(length(text).isin(lengths), _digest(text))
    )
    candidates = materialize_parquet(
        documents.select(
            named(id_column).alias("doc_id"),
            _normalize_lines(named(text_column).cast("string")).alias("lines"),
        )
        .select("doc_id", digests.alias("digests"))
        .select(
            monotonically_increasing_id().alias("row_id"),
            "doc_id",
            col("digests")[0].alias("entire"),
            array_distinct(array_compact("digests")).alias("digests"),
        )
    )
    matches = (
        candidates.withColumn("digest", explode("digests"))
        .join(digest_lookup, "digest")
        .groupBy("row_id")
        .agg(
            array_distinct(flatten(collect_list("entries"))).alias("found"),
            bool_or(col("digest") == col("entire")).alias("is_entire"),
        )
    )
    granted_licenses = F.filter(
        "found", lambda entry: entry["license"] != RIGHTS_RESERVED
    )
    detected = when(size(granted_licenses) > 0, granted_licenses).otherwise(
        col("found")
    )
    return candidates.join(matches, "row_id", "left").select(
        "doc_id",
        coalesce(array_sort(array_distinct(detected["license"])), array()).alias(
            "licenses"
        ),
        array_max(detected)["category"].alias("category"),
        coalesce("is_entire", lit(False)).alias("is_license_text"),
    )


def _normalize_lines(text: Column) -> Column:
    """Reduce each line to lowercase alphanumerics. Copyright lines keep only "all rights reserved"."""

    def normalize_line(line: Column) -> Column:
        notice = when(
            line.contains(_RIGHTS_RESERVED_PHRASE), _RIGHTS_RESERVED_PHRASE
        ).otherwise("")
        content = when(line.rlike(_COPYRIGHT), notice).otherwise(line)
        unnumbered = substr(
            content, length(regexp_extract(content, _LIST_NUMBER, 0)) + 1
        )
        return regexp_replace(replace(unnumbered, lit(" ")), r"[^\p{L}\p{N}]+", "")

    lowercased = replace(lower(coalesce(text, lit(""))), lit("&"), lit("and"))
    return array_remove(transform(split(lowercased, "\n"), normalize_line), "")


def _canonicalize_full_text(lines: Column) -> Column:
    """Return the canonical full text, treating "all rights reserved" as part of the copyright line."""
    terms = array_join(
        array_remove(lines, _RIGHTS_RESERVED_PHRASE.replace(" ", "")), ""
    )
    return _normalize_wording(coalesce(nullif(terms, lit("")), get(lines, 0), lit("")))


def _normalize_wording(bare: Column) -> Column:
    def replace_variant(text: Column, pair: tuple[str, str]) -> Column:
        return replace(text, *map(lit, pair))

    return regexp_replace(
        reduce(replace_variant, SPELLING_VARIANTS, bare),
        _NOTICE_OPENING,
        "licensedunder",
    )


def _digest(canonical: Column) -> Column:
    return unhex(sha2(canonical, 256))
