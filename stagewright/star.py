"""Star schema loaded by the bundled jobs: one fact table and two dimension tables."""

from dataclasses import replace

from pyspark.sql.types import LongType, StringType, TimestampNTZType

from stagewright.spec import Cursor, Field, ForeignKey, TableSpec

_DICTIONARY_FIELDS = (
    Field("dict_id", LongType(), "Key of the entry", required=True),
    Field("dict_value", StringType(), "Text of the entry", required=True),
)
_TIMESTAMP_FIELDS = (
    Field(
        "created",
        TimestampNTZType(),
        "Time of the insert",
        required=True,
        defaults_to_now=True,
    ),
    Field(
        "modified", TimestampNTZType(), "Time of the last update, null before the first"
    ),
)

DICT1 = TableSpec(
    name="dict1_data",
    key=("dict_id",),
    cursor=Cursor("modified"),
    fields=_DICTIONARY_FIELDS + _TIMESTAMP_FIELDS,
    comment="Dictionary whose updates are stamped",
)

DICT2 = TableSpec(
    name="dict2_data",
    key=("dict_id",),
    fields=_DICTIONARY_FIELDS,
    comment="Dictionary whose changes show only between full reads",
)

FACTS = TableSpec(
    name="table_data",
    key=("id",),
    cursor=Cursor("modified"),
    fields=(
        Field("id", LongType(), "Key of the fact", required=True),
        Field("dict1_id", LongType(), "Parent in dict1_data", required=True),
        Field("dict2_id", LongType(), "Parent in dict2_data", required=True),
        Field("comments", StringType(), "Free text", required=True),
        *_TIMESTAMP_FIELDS,
    ),
    foreign_keys=(ForeignKey("dict1_id", DICT1), ForeignKey("dict2_id", DICT2)),
    comment="Facts, each naming one entry of both dictionaries",
)

# Dimension tables come before the fact table that references them.
TABLES = (DICT1, DICT2, FACTS)
CURSOR_TABLES = (DICT1, FACTS)

# Staging tables hold multiple versions of a row, so they have no key constraints. Staged facts
# always include their creation timestamp, so it needs no default.
STAGE_TABLES = (
    replace(DICT1, key=()),
    replace(DICT2, key=()),
    replace(
        FACTS,
        key=(),
        foreign_keys=(),
        fields=tuple(replace(field, defaults_to_now=False) for field in FACTS.fields),
    ),
)
