"""Per-key aggregation with user-defined Python combiners.

Prefer Spark's built-in aggregates where possible. Unlike a pandas aggregate, which needs all of a
key's values in one task, a combiner also aggregates map-side, so hot keys do not cause skew.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Combiner:
    """A user-defined aggregation. Its result must not depend on the order of values or merges.

    Attributes:
        start: Returns an empty accumulator, which must be picklable and should stay small.
        add: Takes an accumulator and a value (`None` for null) and returns the new accumulator.
        merge: Merges two accumulators into one.
        finish: Converts an accumulator to a tuple with one item per output column.
        output: The output schema as a DDL string, such as `"total bigint, average double"`.
    """

    start: Callable[[], Any]
    add: Callable[[Any, Any], Any]
    merge: Callable[[Any, Any], Any]
    finish: Callable[[Any], tuple]
    output: str


def _iter_key_value_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _accumulate(
    combiner: Combiner,
    max_keys: int,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulators: dict[Any, Any] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        yield from _to_record_batches(
            ((key, pickle.dumps(acc)) for key, acc in accumulators.items()), schema
        )
        accumulators.clear()

    for key, value in _iter_key_value_pairs(batches):
        if key not in accumulators:
            if len(accumulators) >= max_keys:
                yield from flush()
            accumulators[key] = combiner.start()
        accumulators[key] = combiner.add(accumulators[key], value)
    yield from flush()


def _merge_and_finalize(
    combiner: Combiner, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_results() -> Iterator[tuple]:
        for key, partials in groupby(_iter_key_value_pairs(batches), itemgetter(0)):
            acc = reduce(
                combiner.merge, (pickle.loads(pickled) for _, pickled in partials)
            )
            yield key, *combiner.finish(acc)

    return _to_record_batches(iter_results(), schema)


def combine_per_key(
    df: DataFrame,
    key: str,
    value: str,
    combiner: Combiner,
    max_keys_in_memory: int = 200_000,
) -> DataFrame:
    """Return one row per key, including the null key, with the combiner's output columns.

    A task holds at most `max_keys_in_memory` accumulators before the shuffle, and one after it.
    """
    key_type = df.schema[key].dataType
    partial_schema = StructType().add(key, key_type).add("_accumulator", "binary")
    schema = StructType([partial_schema[key], *StructType.fromDDL(combiner.output)])
    accumulate = partial(
        _accumulate, combiner, max_keys_in_memory, to_arrow_schema(partial_schema)
    )
    return (
        df.select(key, value)
        .mapInArrow(accumulate, partial_schema)
        .repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(
            partial(_merge_and_finalize, combiner, to_arrow_schema(schema)), schema
        )
    )


def exact_moments() -> Combiner:
    """Return a combiner for the sum, count, average and population variance of non-null integers.

    Python integers do not overflow, so the variance is exact even where doubles would suffer
    catastrophic cancellation.
    """

    def merge(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], left[1] + right[1], left[2] + right[2]

    def add(acc: tuple, value: int | None) -> tuple:
        return acc if value is None else merge(acc, (1, value, value * value))

    def finish(acc: tuple) -> tuple:
        count, total, sum_of_squares = acc
        if not count:
            return 0, 0, 0.0, 0.0
        return (
            total,
            count,
            total / count,
            (count * sum_of_squares - total * total) / count**2,
        )

    output_schema = "total bigint, value_count bigint, average double, variance double"
    return Combiner(lambda: (0, 0, 0), add, merge, finish, output_schema)
