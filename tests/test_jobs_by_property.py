"""Property checks for jobs that produce random or approximate results."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from stagewright.jobs import audits, extracts, generation, loads, reports, streams
from tests.awkward_export import write_export
from tests.support import assert_rows_equal, get_data_folder, connect_duckdb

DATA_FOLDER = get_data_folder("sf0.01")
RANDOM_TEXT_PATTERN = re.compile(r"[A-z]*")
RUN_TIME = datetime(2024, 3, 1)
DAY_BEFORE = datetime(2024, 2, 29)

SOURCE_ROWS_SQL = """
    SELECT table_name, id, dict_value, dict1_id, dict2_id, comments, created, modified FROM (
        SELECT 'dict1_data' AS table_name, * RENAME (dict_id AS id) FROM dict1_data
        UNION ALL BY NAME
        SELECT 'dict2_data' AS table_name, * RENAME (dict_id AS id) FROM dict2_data
        UNION ALL BY NAME
        SELECT 'table_data' AS table_name, * FROM table_data
    )
"""
COMMITTED_ROWS_SQL = """
    SELECT * FROM (
        SELECT 'stage_dict1_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict1_data
        UNION ALL BY NAME
        SELECT 'stage_dict2_data' AS table_name, * RENAME (dict_id AS id) FROM stage_dict2_data
        UNION ALL BY NAME
        SELECT 'stage_table_data' AS table_name, * FROM stage_table_data
    ) JOIN stage_loads USING (load_id) WHERE status = 0
"""


def fetch_rows(sql: str, folder: str = DATA_FOLDER) -> list[tuple]:
    return connect_duckdb(folder).execute(sql).fetchall()


def group_by_table(rows) -> dict[str, dict]:
    tables = defaultdict(dict)
    for row in rows:
        assert row[1] not in tables[row[0]]
        tables[row[0]][row[1]] = row
    return tables


def assert_count_close(count: int, expected: float) -> None:
    assert abs(count - expected) <= 6 * math.sqrt(expected) + 10


def assert_uniform(samples: list, domain) -> None:
    counts = Counter(samples)
    assert set(counts) <= set(domain)
    for value in domain:
        assert_count_close(counts[value], len(samples) / len(domain))


def assert_uniform_across_deciles(sample: set, keys) -> None:
    sorted_keys = sorted(keys)
    for i in range(10):
        decile = sorted_keys[
            len(sorted_keys) * i // 10 : len(sorted_keys) * (i + 1) // 10
        ]
        assert_count_close(
            len(sample.intersection(decile)),
            len(sample) * len(decile) / len(sorted_keys),
        )


def is_random_text(text: str, length: int) -> bool:
    return len(text) == length and bool(RANDOM_TEXT_PATTERN.fullmatch(text))


@pytest.fixture(scope="module")
def source() -> dict[str, dict]:
    return group_by_table(fetch_rows(SOURCE_ROWS_SQL))


@pytest.mark.parametrize("job", [loads.initial_load, loads.incremental_append_load])
def test_load_assigns_single_unused_load_id(spark, job):
    load_ids = {
        row.load_id
        for row in job(spark, DATA_FOLDER).select("load_id").distinct().collect()
    }
    existing_ids = fetch_rows(
        "SELECT load_id FROM stage_loads UNION SELECT load_id FROM stage_table_data"
    )
    assert len(load_ids) == 1
    assert load_ids.isdisjoint([None, *(load_id for (load_id,) in existing_ids)])


def test_each_micro_batch_gets_distinct_load_id(spark):
    load_ids_df = (
        streams.stream_append_load(spark, DATA_FOLDER)
        .select("load_id")
        .dropna()
        .distinct()
    )
    assert load_ids_df.count() == 3


def test_setup_seeds_source_tables(spark, source):
    seeded = group_by_table(generation.setup_datasets(spark, DATA_FOLDER).collect())
    facts = seeded["table_data"].values()
    for name in ("dict1_data", "dict2_data"):
        labels = {key: row.dict_value for key, row in seeded[name].items()}
        assert labels == {key: f"Value {key}" for key in range(1, 11)}
    assert sorted(seeded["table_data"]) == list(range(1, len(source["table_data"]) + 1))
    assert all(re.fullmatch("[0-9a-f]{32}", fact.comments) for fact in facts)
    timestamped_rows = [*facts, *seeded["dict1_data"].values()]
    assert {(row.created, row.modified) for row in timestamped_rows} == {
        (DAY_BEFORE, None)
    }
    key_pairs = [
        (dict1_id, dict2_id) for dict1_id in range(1, 11) for dict2_id in range(1, 11)
    ]
    assert_uniform([(fact.dict1_id, fact.dict2_id) for fact in facts], key_pairs)


def test_populate_generates_rows_after_each_tables_max_key(spark, source):
    generated = group_by_table(generation.populate_source(spark, DATA_FOLDER).collect())
    for name, rows in source.items():
        assert sorted(generated[name]) == list(
            range(max(rows) + 1, max(rows) + 1 + len(rows))
        )
    for name in ("dict1_data", "dict2_data"):
        labels = [row.dict_value for _, row in sorted(generated[name].items())]
        assert labels == [f"Value {number}" for number in range(1, len(labels) + 1)]
    facts = generated["table_data"].values()
    assert_uniform([fact.dict1_id for fact in facts], generated["dict1_data"])
    assert_uniform([fact.dict2_id for fact in facts], generated["dict2_data"])
    assert all(is_random_text(fact.comments, 255) for fact in facts)
    assert_uniform(
        [ord(char) for fact in facts for char in fact.comments], range(65, 123)
    )
    assert {(fact.created, fact.modified) for fact in facts} == {(RUN_TIME, None)}
    assert {row.created for row in generated["dict1_data"].values()} == {DAY_BEFORE}


def test_modify_updates_exact_sample_size_and_preserves_other_rows(spark, source):
    result = group_by_table(generation.modify_source(spark, DATA_FOLDER).collect())
    for name, rows in source.items():
        assert result[name].keys() == rows.keys()
        changed_keys = {key for key, row in result[name].items() if row.changed}
        assert len(changed_keys) == (
            len(rows) * 3 // 10 if name == "table_data" else len(rows) // 2
        )
        assert_uniform_across_deciles(changed_keys, rows)
        assert all(
            result[name][key][:-1] == rows[key] for key in rows.keys() - changed_keys
        )
        for row in (result[name][key] for key in changed_keys):
            assert row.created == rows[row.id][6]
            assert row.modified == (
                None if name == "dict2_data" else datetime(2024, 3, 1, 12)
            )
            text, length = (
                (row.comments, 255) if name == "table_data" else (row.dict_value, 30)
            )
            assert is_random_text(text, length)
    facts = [fact for fact in result["table_data"].values() if fact.changed]
    assert_uniform([fact.dict1_id for fact in facts], source["dict1_data"])
    assert_uniform([fact.dict2_id for fact in facts], source["dict2_data"])


def test_modify_sample_updates_default_row_counts(spark):
    counts_df = (
        generation.modify_sample(spark, DATA_FOLDER).groupBy("table_name").count()
    )
    assert_rows_equal(
        counts_df, [("dict1_data", 5), ("dict2_data", 5), ("table_data", 300)]
    )


def test_generated_facts_have_uniform_foreign_keys(spark, source):
    facts = generation.generate_fact(spark, DATA_FOLDER).collect()
    assert sorted(fact.id for fact in facts) == list(
        range(1, len(source["table_data"]) + 1)
    )
    assert_uniform(
        [fact.dict1_id for fact in facts], range(1, len(source["dict1_data"]) + 1)
    )
    assert len({fact.comments for fact in facts}) == len(facts)


def test_assigned_foreign_keys_are_valid_and_uniform(spark, source):
    facts_df = generation.assign_foreign_keys(spark, DATA_FOLDER)
    expected = fetch_rows("SELECT * EXCLUDE (dict1_id, dict2_id) FROM table_data")
    assert_rows_equal(facts_df.drop("dict1_id", "dict2_id"), expected)
    assert_uniform([fact.dict1_id for fact in facts_df.collect()], source["dict1_data"])
    assert_uniform([fact.dict2_id for fact in facts_df.collect()], source["dict2_data"])


def test_masked_comments_are_random_text_of_same_length(spark, source):
    facts = generation.generate_text(spark, DATA_FOLDER).collect()
    assert len(facts) == len(source["table_data"])
    for fact in facts:
        assert is_random_text(fact.comments, len(source["table_data"][fact.id][5]))


def test_key_samples_have_exact_size_and_are_uniform(spark, source):
    keys = source["table_data"]
    samples = group_by_table(generation.sample_keys(spark, DATA_FOLDER).collect())
    for name, size in (("fixed", 300), ("share", len(keys) * 3 // 10)):
        sampled_keys = {row.id for row in samples[name].values()}
        assert sorted(samples[name]) == list(range(1, size + 1))
        assert len(sampled_keys) == size and sampled_keys <= keys.keys()
        assert_uniform_across_deciles(sampled_keys, keys)


def test_synthetic_facts_match_source_distribution(spark):
    folder = get_data_folder("sf0.1")
    source_rows = fetch_rows("SELECT * FROM table_data", folder)
    generated = generation.populate_like_source(spark, folder).collect()
    tolerance = 3 * math.sqrt(len(source_rows))
    assert sorted(fact.id for fact in generated) == list(range(1, len(source_rows) + 1))
    for get_feature in (
        lambda fact: fact[1],
        lambda fact: fact[2],
        lambda fact: fact[5] is None,
    ):
        expected, actual = Counter(map(get_feature, source_rows)), Counter(
            map(get_feature, generated)
        )
        assert actual.keys() <= expected.keys()
        assert all(
            abs(actual[value] - count) <= tolerance for value, count in expected.items()
        )
    expected, actual = (
        sorted(len(fact[3]) for fact in facts) for facts in (source_rows, generated)
    )
    assert set(actual) <= set(expected)
    assert all(
        abs(bisect_right(actual, n) - bisect_right(expected, n)) <= tolerance
        for n in set(expected)
    )
    min_created = min(fact[4] for fact in source_rows)
    max_created = max(fact[4] for fact in source_rows)
    for fact in generated:
        assert (
            min_created <= fact.created <= max_created
            and (fact.modified or max_created) >= fact.created
        )
        assert RANDOM_TEXT_PATTERN.fullmatch(fact.comments)


@pytest.mark.parametrize(
    "job",
    [
        generation.setup_datasets,
        generation.populate_source,
        generation.modify_source,
        generation.sample_keys,
        generation.populate_like_source,
    ],
)
def test_random_results_depend_on_seed_not_partitioning(spark, settings, job):
    baseline = job(spark, DATA_FOLDER).collect()
    assert set(job(spark, DATA_FOLDER, seed=1).collect()) != set(baseline)
    settings("spark.sql.shuffle.partitions", 3)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_rows_equal(job(spark, DATA_FOLDER), baseline)


@pytest.mark.parametrize(
    "job",
    [
        generation.populate_source,
        generation.modify_source,
        generation.sample_keys,
        generation.populate_like_source,
        generation.generate_fact,
        reports.approx_view_growth,
        reports.approx_load_lag_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_export(tmp_path, {})).collect() == []


def test_view_growth_is_within_five_percent(spark):
    folder = get_data_folder("sf0.1")
    daily_keys = defaultdict(list)
    cumulative_keys = defaultdict(set)
    query = (
        f"SELECT table_name, CAST(inserted_at AS DATE), id FROM ({COMMITTED_ROWS_SQL})"
    )
    for name, load_day, key in fetch_rows(query, folder):
        daily_keys[name, load_day].append(key)
    actual = sorted(reports.approx_view_growth(spark, folder).collect())
    assert [row[:2] for row in actual] == sorted(daily_keys)
    for row in actual:
        loaded_keys = daily_keys[row[:2]]
        cumulative_keys[row.table_name].update(loaded_keys)
        assert row.row_count == len(loaded_keys)
        assert row.day_keys == pytest.approx(len(set(loaded_keys)), rel=0.05, abs=3)
        assert row.total_keys == pytest.approx(
            len(cumulative_keys[row.table_name]), rel=0.05, abs=3
        )


@pytest.mark.parametrize("awkward", [False, True])
def test_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, awkward_folder, awkward
):
    folder = awkward_folder if awkward else get_data_folder("sf0.1")
    lags = defaultdict(list)
    query = f"""
        SELECT table_name, inserted_at, epoch_us(inserted_at) - epoch_us(modified)
        FROM ({COMMITTED_ROWS_SQL}) WHERE load_mode = 'incremental' AND modified IS NOT NULL
    """
    for name, inserted_at, lag_us in fetch_rows(query, folder):
        lags[name, inserted_at.date()].append(lag_us // 1_000_000)
    actual = reports.approx_load_lag_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in actual) == sorted(lags)
    for row in actual:
        sorted_lags = sorted(lags[row[:2]])
        assert (row.row_count, row.max_lag) == (len(sorted_lags), sorted_lags[-1])
        assert row.p50_lag <= row.p90_lag <= row.p99_lag
        for quantile, lag in (
            (0.5, row.p50_lag),
            (0.9, row.p90_lag),
            (0.99, row.p99_lag),
        ):
            min_rank = bisect_left(sorted_lags, lag) + 1
            max_rank = bisect_right(sorted_lags, lag)
            tolerance = 0.01 * len(sorted_lags) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_lags)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_sampled_mismatch_rates_approximate_full_reconciliation(spark, scale):
    folder = get_data_folder(scale)
    findings_df = audits.reconcile_rows(spark, folder).select("table_name", "finding")
    exact_counts = Counter(findings_df.collect())
    source_tables = group_by_table(fetch_rows(SOURCE_ROWS_SQL, folder))
    actual = audits.sampled_reconciliation(spark, folder).collect()
    assert sorted(row.table_name for row in actual) == sorted(source_tables)
    for row in actual:
        row_count = len(source_tables[row.table_name])
        assert (row.source_rows, row.sample_size) == (row_count, min(row_count, 10_000))
        tolerance = 1e-12 if row.sample_size == row_count else 0.025
        for finding, rate in (
            ("missing", row.missing_share),
            ("different", row.different_share),
        ):
            assert rate == pytest.approx(
                exact_counts[row.table_name, finding] / row_count, abs=tolerance
            )


def test_sampled_mismatch_rates_are_null_for_empty_tables(spark, tmp_path):
    result_df = audits.sampled_reconciliation(spark, write_export(tmp_path, {}))
    assert_rows_equal(result_df.drop("table_name"), [(0, 0, None, None)] * 3)


def test_discovered_database_is_fully_copied(spark):
    folder = get_data_folder("sf0.001")
    expected = []
    for name in extracts.SALES_TABLES:
        rows = fetch_rows(f"SELECT * FROM {name}", folder)
        expected.append((name, len(rows[0]), len(rows), len(rows), True))
    assert_rows_equal(extracts.load_discovered_database(spark, folder), expected)
