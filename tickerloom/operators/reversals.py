"""Segment time series into alternating rising and falling phases.

Each phase boundary depends on the previous one, which window functions cannot express. Spark
partitions and sorts the points, and each task scans them in a single pass, one batch at a time.
"""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

_PHASES_SCHEMA = pa.schema(
    {
        "series": pa.string(),
        "phase_no": pa.int32(),
        "start_date": pa.date32(),
        "start_value": pa.float64(),
        "end_date": pa.date32(),
        "end_value": pa.float64(),
        "confirmed_date": pa.date32(),
    }
)
_PHASES_PER_BATCH = 10_000

# (series name, days since the Unix epoch, value)
_Point = tuple[str, int, float]


def _iter_points(batches: Iterator[pa.RecordBatch]) -> Iterator[_Point]:
    for batch in batches:
        columns = batch["series"], batch["date"].cast(pa.int32()), batch["value"]
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in columns)
        )


def _iter_phases(
    points: Iterator[_Point], fall_ratio: float, rise_ratio: float
) -> Iterator[tuple]:
    series, day, value = next(points)
    start = extremum = (day, value)
    phase_no = 1
    for _, day, value in points:
        if phase_no % 2:
            is_new_extremum = value > extremum[1]
            is_reversal = value <= fall_ratio * extremum[1]
        else:
            is_new_extremum = value < extremum[1]
            is_reversal = value >= rise_ratio * extremum[1]
        if is_reversal:
            yield series, phase_no, *start, *extremum, day
            start, phase_no = extremum, phase_no + 1
        if is_reversal or is_new_extremum:
            extremum = (day, value)
    yield series, phase_no, *start, day, value, None


def detect_reversal_phases(
    points: DataFrame, fall_ratio: float, rise_ratio: float
) -> DataFrame:
    """Detect the phases of each ``series`` from ``date`` and ``value``. Odd-numbered phases rise.

    A rising phase ends at its peak once a value is at most ``fall_ratio`` times the peak. A falling
    phase ends at its trough once a value is at least ``rise_ratio`` times the trough. The last
    phase is unconfirmed.
    """

    def detect_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        by_series = groupby(_iter_points(batches), itemgetter(0))
        phases = (
            phase
            for _, series in by_series
            for phase in _iter_phases(series, fall_ratio, rise_ratio)
        )
        for rows in batched(phases, _PHASES_PER_BATCH):
            yield pa.record_batch(list(zip(*rows)), schema=_PHASES_SCHEMA)

    return (
        points.select("series", "date", "value")
        .repartition("series")
        .sortWithinPartitions("series", "date")
        .mapInArrow(detect_in_partition, from_arrow_schema(_PHASES_SCHEMA))
    )
