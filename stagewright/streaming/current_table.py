"""A stored table with one row per key, updated by merging each micro-batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stagewright.operators.joins import filter_by_batch_keys
from stagewright.operators.merge import merge_batch
from stagewright.spec import TableSpec
from stagewright.stores.base import Layout, Store, Transform


@dataclass(frozen=True)
class CurrentTable:
    """An upsert target where `settle` reduces each key to one row using only the row values.

    Merges are therefore idempotent and independent of batch order, so a job can safely fail at any
    point. Each batch rewrites only the files containing its keys and is published atomically.
    """

    store: Store
    table: TableSpec
    settle: Transform

    def add(self, batch: DataFrame) -> None:
        store = self.store
        name = self.table.name
        key = self.table.key
        if store.has(name):
            filter_affected = partial(filter_by_batch_keys, batch=batch, key=key)
            transform = partial(merge_batch, batch=batch, key=key, settle=self.settle)
            store.publish(
                store.draft_change(name, filter_affected, transform, layout=Layout(key))
            )
        else:
            store.publish(store.draft(name, self.settle(batch), layout=Layout(key)))

    def read(self) -> DataFrame:
        return self.store.read(self.table.name)
