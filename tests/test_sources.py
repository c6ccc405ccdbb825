"""Test folder, SQL query and generator sources."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, TimestampNTZType

from stagewright import (
    Field,
    FolderSource,
    FrameSource,
    TableSpec,
    generator_resource,
    load_resources,
    query_resource,
)
from tests.support import assert_rows_equal, day


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_folder_source_lists_and_reads_tables(spark, frame, tmp_path, file_format):
    df = frame([(1, "a"), (2, None)], "id long, text string")
    for name in ("one", "two"):
        df.write.save(str(tmp_path / f"{name}.{file_format}"), file_format)
    (tmp_path / "notes.txt").write_text("not a table")
    source = FolderSource(
        spark, tmp_path, schemas={"two": df.schema}, file_format=file_format
    )
    assert source.tables() == ["one", "two"]
    assert list(source.scan(["two", "unknown"])) == ["two"]
    assert_rows_equal(source.read("two"), df)


def test_query_resolves_source_tables_without_leaking_temp_views(spark, frame):
    source = FrameSource(spark, {"numbers": frame([(1,), (2,)], "n int")})
    sql = "WITH big AS (SELECT * FROM Numbers WHERE n > 1) SELECT n, '{n}' FROM big -- the rest"
    assert_rows_equal(source.query(sql), [(2, "{n}")])
    assert_rows_equal(source.query("SELECT sum(n) FROM numbers;"), [(3,)])
    assert not spark.catalog.tableExists("numbers")


def test_schema_hints_apply_to_null_missing_and_string_columns(spark, frame, stage):
    source = FrameSource(spark, {"raw": frame([("7",), ("seven",)], "n string")})
    hints = {"n": "bigint", "modified": "timestamp_ntz", "absent": "date"}
    resource = query_resource(
        source, "typed", "SELECT n, NULL AS modified FROM raw", hints=hints
    )
    load_resources(stage, [resource])
    loaded_df = stage.committed(resource.table).drop("load_id")
    assert dict(loaded_df.dtypes) == hints
    assert_rows_equal(loaded_df, [(7, None, None)])
    quarantined_df = stage.committed(TableSpec("typed_quarantine")).drop("load_id")
    assert_rows_equal(quarantined_df, [("invalid n", '{"n":"seven"}')])


def test_generator_runs_once_per_split(spark, stage):
    created_at = day(0)

    def generate_page(split):
        for i in range(split["id"]):
            yield {
                "id": split["id"] * 10 + i,
                "created": created_at,
                "undeclared": "kept",
            }

    timestamp_fields = [
        Field(name, TimestampNTZType()) for name in ("created", "modified")
    ]
    table = TableSpec("pages", fields=(Field("id", LongType()), *timestamp_fields))
    report = load_resources(
        stage, [generator_resource(table, spark.range(4), generate_page, batch_rows=2)]
    )
    assert report.row_counts == {"pages": 6}
    expected = [(key, created_at, None, "kept") for key in (10, 20, 21, 30, 31, 32)]
    assert_rows_equal(stage.committed(table).drop("load_id"), expected)


def load_records_as_resource(
    spark, stage, records: list, **hints: str
) -> dict[str, int]:
    def generate_record(split):
        yield records[split["id"]]

    splits_df = spark.range(0, len(records), 1, 2)
    resource = generator_resource(
        TableSpec("loose"), splits_df, generate_record, "replace", hints
    )
    return load_resources(stage, [resource]).row_counts


def test_generator_with_only_schema_hints_preserves_all_values(spark, stage):
    sparse_fields = {
        "on": date(2024, 1, 2),
        "raw": b"\x00\xff",
        "price": Decimal("1.25"),
        "ok": False,
    }
    records = [
        {
            "id": 1,
            "text": "2024-01-01 00:00:00",
            "at": day(69.1),
            "never": None,
            "tags": ["é"],
        },
        {"text": "7", "id": 2**63 - 1, "Text": "other", "sizes": [1, None]},
        {"id": 0.1, "a.b": {"k": 1}, **sparse_fields},
    ]
    assert load_records_as_resource(
        spark, stage, records, modified="timestamp_ntz", sizes="array<int>"
    ) == {"loose": 3}
    loaded_df = stage.committed(TableSpec("loose")).drop("load_id")
    expected_types = {
        "id": "bigint",
        "text": "string",
        "at": "timestamp_ntz",
        "modified": "timestamp_ntz",
    }
    assert (
        expected_types.items() <= dict(loaded_df.dtypes).items()
        and "never" not in loaded_df.columns
    )
    assert_rows_equal(
        [
            {k: v for k, v in row.asDict().items() if v is not None}
            for row in loaded_df.collect()
        ],
        [
            {"id": 1, "text": "2024-01-01 00:00:00", "at": day(69.1), "tags": '["é"]'},
            {"text": "7", "id": 2**63 - 1, "Text__string": "other", "sizes": [1, None]},
            {"id__double": 0.1, "a.b": '{"k": 1}', **sparse_fields},
        ],
    )


def test_invalid_generator_records_are_quarantined(spark, stage):
    # Synthetic invalid records: a lone surrogate, a schema hint mismatch, an unsupported type and a non-dict record.
    invalid_records = [
        {"id": 2, "alias": "\ud83d"},
        {"id": "three"},
        {"id": 4, "alias": range(3)},
        "text",
    ]
    counts = load_records_as_resource(
        spark, stage, [{"id": "1", "alias": "a"}, *invalid_records], id="bigint"
    )
    assert counts == {"loose": 1, "loose_quarantine": 4}
    assert_rows_equal(stage.committed(TableSpec("loose")).drop("load_id"), [(1, "a")])
    quarantined_text = " ".join(
        row.record for row in stage.store.read("loose_quarantine").collect()
    )
    assert all(
        substring in quarantined_text
        for substring in ("ud83d", "three", "range(0, 3)", "text")
    )
    assert load_records_as_resource(spark, stage, []) == {
        "loose": 0,
        "loose_quarantine": 0,
    }
