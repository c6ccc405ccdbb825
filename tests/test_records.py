"""Test loading schemaless records. All payloads, including the malformed ones, are synthetic."""

import json

import pytest

from stagewright import TableSpec
from stagewright.operators import records as operators
from stagewright.plans import records
from stagewright.star import DICT1, DICT2
from tests.support import assert_rows_equal

THINGS = TableSpec("things")


@pytest.fixture
def make_records(frame):
    def make(*entries, first_id=0):
        rows = [
            (
                record_id,
                resource,
                batch_no,
                payload if isinstance(payload, str) else json.dumps(payload),
            )
            for record_id, (resource, batch_no, payload) in enumerate(entries, first_id)
        ]
        return frame(
            rows * 2, "record_id long, resource string, batch_no int, payload string"
        )

    return make


def test_invalid_records_are_quarantined_once_with_reason(stage, make_records):
    payload = {"dict_id": 1, "dict_value": "", "created": "2024-01-01 00:00:00"}
    records_df = make_records(
        ("dict1_data", 1, {**payload, "extra": [1]}),
        ("DICT1_DATA", 1, payload),
        ("dict1_data", 1, '{"dict_id": 1'),
        ("dict1_data", 1, {**payload, "dict_value": None}),
        ("dict1_data", 1, {**payload, "modified": "soon"}),
        ("dict2_data", 1, {**payload, "dict_id": "1"}),
    )
    for _ in range(2):
        report = records.load_typed_records(stage, records_df, [DICT1, DICT2])
    assert report.row_counts == {
        "dict1_data": 1,
        "dict2_data": 0,
        "records_quarantine": 5,
    }
    assert_rows_equal(
        stage.committed(records.RECORDS_QUARANTINE).select("record_id", "reason"),
        [
            (1, "unknown resource"),
            (2, "not a JSON object"),
            (3, "missing dict_value"),
            (4, "invalid modified"),
            (5, "invalid dict_id"),
        ],
    )


def test_schema_evolution_adds_column_on_first_non_null_value(stage, make_records):
    records_df = make_records(
        ("things", 1, {"a": 1, "b": None}), ("things", 2, {"b": "x"}), ("things", 3, {})
    )
    load_ids = records.load_records_with_schema_evolution(stage, records_df, THINGS)
    assert stage.rows(THINGS).columns == ["record_id", "batch_no", "load_id", "a", "b"]
    assert_rows_equal(
        stage.committed(THINGS).select("load_id", "a", "b"),
        [(load_ids[0], 1, None), (load_ids[1], None, "x"), (load_ids[2], None, None)],
    )


def test_field_type_change_between_runs_preserves_all_values(stage, make_records):
    records.load_records_with_schema_evolution(
        stage, make_records(("things", 1, {"a": 1})), THINGS
    )
    second_batch = [
        ("things", 2, {"a": value}) for value in ("x", 2.5, [1, "s"], 2, 2**64)
    ]
    records.load_records_with_schema_evolution(
        stage, make_records(*second_batch, first_id=1), THINGS
    )
    assert_rows_equal(
        stage.committed(THINGS).select("a", "a__string", "a__float", "a__json"),
        [
            (1, None, None, None),
            (None, "x", None, None),
            (None, None, 2.5, None),
            (None, None, None, '[1,"s"]'),
            (2, None, None, None),
            (None, None, 2.0**64, None),
        ],
    )


def test_special_and_colliding_field_names_map_to_distinct_columns(stage, make_records):
    names = ["a", "A", "a.b", "a b", "", "`", "a__string", "load_id", "Record_ID", "é"]
    payload = {name: i for i, name in enumerate(names)}
    records.load_records_with_schema_evolution(
        stage, make_records(("things", 1, payload)), THINGS
    )
    stored_types = records.get_stored_types(stage, THINGS)
    value_cols = [
        operators.read_evolved_field(name, ["integer"], stored_types) for name in names
    ]
    assert_rows_equal(
        stage.committed(THINGS).select(value_cols), [tuple(range(len(names)))]
    )


def test_wide_record_is_loaded_with_all_fields(stage, make_records):
    payload = {f"key{i}": i for i in range(2001)}
    records.load_records_with_schema_evolution(
        stage, make_records(("things", 1, payload)), THINGS
    )
    assert payload.items() <= stage.rows(THINGS).first().asDict().items()
