"""Document quality rules, evaluated once into a table of metrics and failure bitmasks.

Scanning the text is the expensive step, so it happens once: `compute_quality_metrics` records the
rules that each document fails in an integer bitmask. A policy is a mask over those bits. Applying a
new policy version or measuring the impact of a single rule then reads only the metrics table.

Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    regexp_count,
    replace,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from stagewright.functions.literals import column as named
from stagewright.llm.frames import columns_except

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
PHRASE_WORDS = 3

# A phrase key stores the position in this many low bits and the hash in the remaining bits.
_POSITION_BITS = 31

# The strict policy rejects documents in which these insults occur too frequently.
ABUSIVE_WORDS = (
    "dumb",
    "idiot",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "stupid",
    "worthless",
)


@dataclass(frozen=True)
class Rule:
    """A quality rule, where `fails` is a SQL predicate over the metrics.

    `bit` must not change while any stored metrics table depends on it.
    """

    bit: int
    name: str
    fails: str


RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "100 * n_symbols > 25 * n_words"),
    Rule(3, "word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule(4, "few_letters", "100 * n_letters < 60 * word_chars"),
    Rule(5, "capitals", "100 * n_capitals > 50 * n_letters"),
    Rule(6, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(7, "bullet_lines", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(8, "cut_off_lines", "100 * n_cut_off_lines > 30 * n_lines"),
    Rule(9, "abuse", "n_abusive_words > 1 AND 200 * n_abusive_words > n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The set of rules a document must pass. Changing the set requires a new version."""

    version: str
    enforced: tuple[str, ...]

    def mask(self, rules: Sequence[Rule] = RULES) -> int:
        bit_by_name = {rule.name: rule.bit for rule in rules}
        if unknown := set(self.enforced) - bit_by_name.keys():
            raise ValueError(
                f"Policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return sum(1 << bit_by_name[name] for name in set(self.enforced))

    def keeps(self, failure_bits: Column, rules: Sequence[Rule] = RULES) -> Column:
        return failure_bits.bitwiseAND(self.mask(rules)) == 0


BASE = Policy("base-1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "standard-1", (*BASE.enforced, "symbols", "word_length", "few_letters", "capitals")
)
STRICT = Policy(
    "strict-1",
    (*STANDARD.enforced, "duplicate_lines", "bullet_lines", "cut_off_lines", "abuse"),
)
POLICIES = (BASE, STANDARD, STRICT)


def split_words(text: Column) -> Column:
    """Return all matches of `WORD`. Splitting on one literal character is much faster than regex."""
    for whitespace in "\t\n\x0b\x0c\r":
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def compute_quality_metrics(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, all quality metrics and `failure_bits` for each input row.

    Null text is treated as empty: every metric is zero and `too_few_words` fails. Ids are passed
    through unchanged, so they may be null or duplicated. Other columns are ignored.
    """
    evaluated_df = _evaluate_rules(documents, named(id_column), text_column, rules)
    return evaluated_df.select(col("carried").alias("doc_id"), "entry.*")


def apply_policy(
    metrics_df: DataFrame, policy: Policy = STANDARD, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the `kept`, `policy` and `rejected_by` columns, replacing them if already present."""
    bits = col("failure_bits")
    mask = policy.mask(rules)
    reasons = [
        when(bits.bitwiseAND(mask & (1 << rule.bit)) != 0, rule.name) for rule in rules
    ]
    return metrics_df.select(
        *map(named, columns_except(metrics_df, ["kept", "policy", "rejected_by"])),
        policy.keeps(bits, rules).alias("kept"),
        lit(policy.version).alias("policy"),
        array_compact(array(*reasons)).alias("rejected_by"),
    )


def filter_by_policy(
    documents: DataFrame,
    policy: Policy = STANDARD,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `policy`, unchanged. Evaluation is per row, with no shuffle."""
    evaluated_df = _evaluate_rules(documents, struct("*"), text_column, rules)
    return evaluated_df.filter(policy.keeps(col("entry.failure_bits"), rules)).select(
        "carried.*"
    )


def compute_rule_ablations(
    metrics_df: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Count the documents and words each policy retains, as defined and with each rule toggled.

    Toggling disables a rule that is `enforced` and enables one that is not. The metrics are first
    aggregated by failure bitmask, so this costs one narrow scan. Empty input returns no rows.
    """
    cases = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(policy.mask(rules)).cast("long").alias("mask"),
            lit(1 << rule.bit).cast("long").alias("flag"),
        )
        for policy in policies
        for rule in rules
    ]
    counts_df = metrics_df.groupBy("failure_bits").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def sum_if(value_column: str, condition: str) -> Column:
        return F.sum(when(expr(condition), col(value_column)).otherwise(0))

    return (
        counts_df.select("*", inline(array(*cases)))
        .groupBy("policy", "rule", expr("(mask & flag) != 0").alias("enforced"))
        .agg(
            sum_if("documents", "(failure_bits & flag) != 0").alias("n_failing"),
            sum_if("documents", "(failure_bits & mask) = 0").alias("n_kept"),
            sum_if("documents", "(failure_bits & (mask ^ flag)) = 0").alias(
                "n_kept_if_switched"
            ),
            sum_if("words", "(failure_bits & mask) = 0").alias("words_kept"),
            sum_if("words", "(failure_bits & (mask ^ flag)) = 0").alias(
                "words_kept_if_switched"
            ),
        )
    )


def _evaluate_rules(
    documents: DataFrame, passthrough: Column, text_column: str, rules: Sequence[Rule]
) -> DataFrame:
    """Return `passthrough` as `carried`, and a struct of metrics and `failure_bits` as `entry`."""
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("Every rule needs a bit of its own, from 0 to 62")
    text = coalesce(named(text_column).cast("string"), lit(""))
    split_df = documents.select(
        passthrough.alias("carried"), text.alias("text")
    ).withColumns(
        {
            "words": split_words(col("text")),
            "lines": F.filter(split("text", "\n"), lambda line: line.rlike(WORD)),
        }
    )
    metrics = _metric_columns()
    metrics_df = (
        split_df.withColumn("keys", _phrase_keys(col("words")))
        .withColumn("phrases", _candidate_repeated_phrases(col("words"), col("keys")))
        .select(
            "carried",
            *(metric.cast("long").alias(name) for name, metric in metrics.items()),
        )
    )
    flags = [when(expr(rule.fails), 1 << rule.bit).otherwise(0) for rule in rules]
    failure_bits = reduce(
        lambda acc, flag: acc.bitwiseOR(flag), flags, lit(0).cast("long")
    )
    metrics_struct = struct(*metrics, failure_bits.alias("failure_bits"))
    # The explode blocks predicate pushdown. A pushed-down filter would inline the arrays above
    # into the lambdas that index them, recomputing them for every word.
    return metrics_df.select("carried", explode(array(metrics_struct)).alias("entry"))


def _metric_columns() -> dict[str, Column]:
    text = col("text")
    words = col("words")
    lines = col("lines")
    word_chars = concat_ws("", words)
    abuse_pattern = rf" (?i:{'|'.join(ABUSIVE_WORDS)})s?\b"

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def ends_with_ellipsis(line: Column) -> Column:
        return rtrim(line).endswith("...") | rtrim(line).endswith("…")

    return {
        "n_words": size(words),
        "word_chars": length(word_chars),
        "n_symbols": count_matches(SYMBOL),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_phrases(col("phrases")),
        "n_lines": size(lines),
        "n_letters": length(word_chars)
        - regexp_count(word_chars, lit(r"\P{IsAlphabetic}")),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_bullet_lines": size(
            F.filter(lines, lambda line: line.rlike(r"^\s*[-*•‣◦]\s"))
        ),
        "n_cut_off_lines": size(F.filter(lines, ends_with_ellipsis)),
        "n_abusive_words": regexp_count(
            concat_ws(" ", lit(""), words), lit(abuse_pattern)
        ),
    }


def _phrase_keys(words: Column) -> Column:
    """Return a key per n-gram of `PHRASE_WORDS` words, sorted so equal hashes are adjacent."""

    def build_key(word: Column, position: Column) -> Column:
        phrase_hash = xxhash64(
            word, *(words[position + i] for i in range(1, PHRASE_WORDS))
        )
        return shiftleft(phrase_hash, _POSITION_BITS).bitwiseOR(position)

    n_phrases = greatest(size(words) - (PHRASE_WORDS - 1), lit(0))
    return sort_array(transform(F.slice(words, 1, n_phrases), build_key))


def _candidate_repeated_phrases(words: Column, keys: Column) -> Column:
    """Return the text and position of phrases that share a hash, sorted so duplicates are adjacent.

    Hashes sort much faster than strings. Comparing the few candidates by text keeps the count exact.
    """

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        is_same_hash = shiftright(key.bitwiseXOR(next_key), _POSITION_BITS) == 0
        return when(is_same_hash, array(key, next_key))

    def get_phrase(key: Column) -> Column:
        position = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = concat_ws(" ", *(words[position + i] for i in range(PHRASE_WORDS)))
        return struct(text.alias("text"), position.alias("at"))

    pairs = array_compact(
        zip_with(keys, F.slice(keys, 2, size(keys)), pair_if_same_hash)
    )
    return sort_array(transform(array_distinct(flatten(pairs)), get_phrase))


def _count_words_in_repeated_phrases(phrases: Column) -> Column:
    def is_duplicate(phrase: Column, index: Column) -> Column:
        prev_phrase = get(phrases, index - 1)
        next_phrase = get(phrases, index + 1)
        return (phrase["text"] == prev_phrase["text"]) | (
            phrase["text"] == next_phrase["text"]
        )

    def get_positions(phrase: Column) -> Column:
        return array(*(phrase["at"] + i for i in range(PHRASE_WORDS)))

    return size(
        array_distinct(
            flatten(transform(F.filter(phrases, is_duplicate), get_positions))
        )
    )
