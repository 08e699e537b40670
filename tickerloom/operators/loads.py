"""Incrementally merge a raw table into target tables, tracking applied loads in a ledger.

A load is the set of rows sharing a ``loaded_at``. The ledger is committed with each load's changes,
so an interrupted run resumes at the first unapplied load. It also records each load's row count,
which is used to detect rows that arrived after the load was applied.
"""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from tickerloom.sources.published import Draft, TableSet
from tickerloom.sources.scratch import Scratch
from tickerloom.steps import run_concurrently

log = logging.getLogger(__name__)

LEDGER_TABLE = "applied_loads"

MergeFn = Callable[[DataFrame, Draft], object]


def _row_counts_by_load(loads: DataFrame) -> dict[int, int]:
    """Map each load timestamp, in microseconds, to its maximum ``raw_rows``."""
    return dict(sorted(loads.select(unix_micros("loaded_at"), "raw_rows").collect()))


def get_load_timestamp(draft: Draft) -> Column:
    """Return the ``loaded_at`` of the load being merged into the draft."""
    return timestamp_micros(lit(draft.notes["load"]))


def get_load_row_count(draft: Draft) -> int:
    """Return the raw row count of the load being merged into the draft."""
    return draft.notes["load_rows"]


class PendingLoads:
    """Raw loads not yet applied to a target. ``rows`` holds their data, cleaned only once.

    A load that has gained rows or arrived out of order is merged like any other. If ``in_order``
    is set, such a load instead triggers a full rebuild of the target from all loads.
    """

    def __init__(
        self,
        raw_df: DataFrame,
        clean_fn: Callable[[DataFrame], DataFrame],
        target: TableSet,
        scratch: Scratch,
        in_order: bool = False,
    ):
        row_counts = _row_counts_by_load(
            raw_df.groupBy("loaded_at").agg(F.count("*").alias("raw_rows"))
        )
        applied = (
            _row_counts_by_load(target.read(LEDGER_TABLE))
            if LEDGER_TABLE in target
            else {}
        )
        self._due = {
            load_ts: count
            for load_ts, count in row_counts.items()
            if count > applied.get(load_ts, 0)
        }
        self._anew = bool(
            in_order and applied and self._due and min(self._due) <= max(applied)
        )
        if self._anew:
            log.warning(
                "An earlier load has changed, so %s is built anew", target.folder.uri
            )
            self._due = row_counts
        self._target = target
        self.raw_rows = sum(row_counts.values())

        # Unlike the isin filter, this lower bound lets the scan skip files from older loads.
        is_recent = col("loaded_at") >= timestamp_micros(
            lit(min(self._due, default=None))
        )
        load_ts = unix_micros("loaded_at")
        cleaned_df = clean_fn(raw_df.filter(is_recent & load_ts.isin(list(self._due))))
        self.rows = scratch.table(cleaned_df.withColumn("load", load_ts), "load")

    def apply(self, merge_fn: MergeFn) -> None:
        """Merge and publish each load, oldest first. A full rebuild publishes once, at the end."""
        if self._anew:
            with self._target.update() as draft:
                for name in draft.table_names:
                    draft.drop(name)
                for load_ts in self._due:
                    self._apply_one(load_ts, merge_fn, draft)
        else:
            for load_ts in self._due:
                with self._target.update() as draft:
                    self._apply_one(load_ts, merge_fn, draft)

    def _apply_one(self, load_ts: int, merge_fn: MergeFn, draft: Draft) -> None:
        draft.notes.update(load=load_ts, load_rows=self._due[load_ts])
        ledger_entry = draft.spark.range(1, numPartitions=1).select(
            get_load_timestamp(draft).alias("loaded_at"),
            lit(self._due[load_ts]).cast("bigint").alias("raw_rows"),
        )
        steps = {
            "merge": partial(
                merge_fn, self.rows.filter(col("load") == load_ts).drop("load"), draft
            ),
            "record": partial(draft.append, LEDGER_TABLE, ledger_entry),
        }
        run_concurrently(draft.spark, steps)
