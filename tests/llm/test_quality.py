from __future__ import annotations

from collections import Counter

import pytest

from stagewright.llm import jobs, quality
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    random_text,
    sample_rows,
    tokenize_words,
)
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_data_folder,
    get_physical_plan,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = random_text(1, 200)

# Synthetic low-quality texts, each designed to fail exactly one rule.
LOW_QUALITY_TEXTS = {
    "too_few_words": random_text(2, 49),
    "repeated_phrases": f"{random_text(3, 30)} {random_text(3, 30)}",
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "word_length": CLEAN_TEXT.replace("wo", "wo" * 10),
    "few_letters": CLEAN_TEXT.replace("wo", "12345678"),
    "capitals": CLEAN_TEXT.upper(),
    "duplicate_lines": "\nagain\n".join(random_text(seed, 9) for seed in range(12)),
    "bullet_lines": "\n".join(f"- {random_text(seed, 9)}" for seed in range(12)),
    "cut_off_lines": "\n".join(f"{random_text(seed, 9)}..." for seed in range(12)),
    "abuse": f"{CLEAN_TEXT} Idiot, you loser.",
}


def compute_reference_metrics(text: str | None) -> tuple[int, ...]:
    words = tokenize_words(text)
    lines = [line for line in (text or "").split("\n") if tokenize_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_implementation(frame):
    texts = [
        "a a a",
        "a a a a",
        "a b c a b c d",
        "x\n\n \nx\nx\r\n\n<#>",
        random_text(4, 300, 6),
    ]
    long_texts = [random_text(5, 150_000, 60), "ha " * 150_000]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate([*texts, *long_texts, *LOW_QUALITY_TEXTS.values()]),
    ]
    result_df = quality.compute_quality_metrics(frame(rows, DOCUMENTS_SCHEMA)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_rows_equal(
        result_df, [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(frame):
    rows = [("clean", CLEAN_TEXT), *LOW_QUALITY_TEXTS.items()]
    metrics_df = quality.compute_quality_metrics(
        frame(rows, "doc_id string, text string")
    )
    result_df = quality.apply_policy(
        quality.apply_policy(metrics_df, quality.BASE), quality.STRICT
    )
    expected = [
        (rule.name, 1 << rule.bit, False, [rule.name]) for rule in quality.RULES
    ]
    assert_rows_equal(
        result_df.select("doc_id", "failure_bits", "kept", "rejected_by"),
        [("clean", 0, True, []), *expected],
    )


def test_ablations_match_reapplying_policy_with_rule_toggled(frame):
    patterns = [(bits * 37 % 1024 & bits * 11, bits) for bits in range(200)]
    ablations = quality.compute_rule_ablations(
        frame(patterns, "failure_bits long, n_words long")
    ).collect()
    policies = {policy.version: policy for policy in quality.POLICIES}
    assert len(ablations) == len(policies) * len(quality.RULES)
    for row in ablations:
        policy = policies[row.policy]
        toggled_policy = quality.Policy(
            "switched", tuple(set(policy.enforced) ^ {row.rule})
        )
        masks = policy.mask(), toggled_policy.mask()
        word_counts, toggled_word_counts = (
            [n for bits, n in patterns if not bits & mask] for mask in masks
        )
        assert row.enforced == (row.rule in policy.enforced)
        assert (row.n_kept, row.words_kept) == (len(word_counts), sum(word_counts))
        assert (row.n_kept_if_switched, row.words_kept_if_switched) == (
            len(toggled_word_counts),
            sum(toggled_word_counts),
        )


def test_filter_preserves_conflicting_columns_and_tokenizes_once(
    frame, spark, tmp_path
):
    schema = (
        "doc_id long, text string, words int, entry string, `a.b` int, failure_bits int"
    )
    rows = [
        (1, CLEAN_TEXT, 2, "e", 3, 4),
        (1, CLEAN_TEXT, None, None, None, 7),
        (2, None, 2, "e", 3, 0),
    ]
    frame(rows, schema).write.parquet(str(tmp_path / "rows"))
    filtered_df = quality.filter_by_policy(spark.read.parquet(str(tmp_path / "rows")))
    plan = get_physical_plan(filtered_df)
    assert plan.count("array_remove(split(") == plan.count("xxhash64(") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
    assert_rows_equal(filtered_df, rows[:2])


def test_handles_empty_input(frame):
    metrics_df = quality.compute_quality_metrics(frame([], DOCUMENTS_SCHEMA))
    assert (
        quality.apply_policy(metrics_df).isEmpty()
        and quality.compute_rule_ablations(metrics_df).isEmpty()
    )


def test_rejects_invalid_rules_and_policies(frame):
    with pytest.raises(ValueError, match="unknown rules"):
        quality.Policy("typo-1", ("simbols",)).mask()
    with pytest.raises(ValueError, match="bit of its own"):
        quality.compute_quality_metrics(
            frame([], DOCUMENTS_SCHEMA),
            [*quality.RULES, quality.Rule(0, "new", "true")],
        )


def test_job_matches_reference_sql_and_labels(spark):
    folder = get_data_folder("sf0.01")
    result_df = jobs.quality_rules(spark, folder).cache()
    base_df = result_df.select("doc_id", *COUNT_COLUMNS, "base_failed")
    assert_matches_sql(base_df, jobs.expected_sql("quality_measurements"), folder)
    predictions = dict(
        result_df.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    result_df.unpersist()
    labels = sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    matches = [
        predictions[doc_id] == bool(label)
        for doc_id, label in labels
        if doc_id in predictions
    ]
    assert sum(matches) >= 0.99 * len(matches) > 0
