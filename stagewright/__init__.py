"""Load operational tables into an analytical staging area with Spark and keep them up to date."""

from stagewright.plans.loading import append_table_by_table, load_resources, run_load
from stagewright.plans.stage import Load, Stage
from stagewright.plans.views import publish_actual_views
from stagewright.session import build_session
from stagewright.sources.folder import FolderSource
from stagewright.sources.frames import FrameSource
from stagewright.sources.resources import (
    Resource,
    database_query_resource,
    generator_resource,
    query_resource,
    table_resource,
)
from stagewright.spec import Cursor, Field, ForeignKey, TableSpec
from stagewright.stores.dataset import Dataset

__all__ = [
    "Cursor",
    "Dataset",
    "Field",
    "FolderSource",
    "ForeignKey",
    "FrameSource",
    "Load",
    "Resource",
    "Stage",
    "TableSpec",
    "append_table_by_table",
    "build_session",
    "database_query_resource",
    "generator_resource",
    "load_resources",
    "publish_actual_views",
    "query_resource",
    "run_load",
    "table_resource",
]
