"""Count text units, such as words or byte n-grams, across a corpus and sum their scores for each text.

The unit table grows with the corpus and cannot be broadcast, and shuffling every occurrence is too expensive.
A few units account for most occurrences, so those are broadcast and scored map-side. The rare units are
joined, and none of them is a hot key. The frequency threshold does not affect results.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import materialize

_CHUNK_UNITS = 1 << 20
_FREQUENT_UNIT_BYTES = 64

#: Yields the units of one UTF-8 text in one or more arrays. Must produce at least one unit.
Splitter = Callable[[bytes], Iterator[pa.Array]]


class UnitModel(NamedTuple):
    """A scoring model whose ``table`` has (unit, occurrences, trained, log10_p) for every unit ``split`` finds."""

    name: str
    split: Splitter
    table: DataFrame


def _iter_unit_chunks(
    texts: pa.Array, split: Splitter
) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """Yield the units of ``texts`` in bounded chunks, as (text index of each unit, units)."""
    row_indices, arrays, size = [], [], 0
    for row_idx, text in enumerate(texts):
        for units in split(text.as_buffer().to_pybytes()):
            if size >= _CHUNK_UNITS:
                yield np.repeat(row_indices, list(map(len, arrays))), pa.concat_arrays(
                    arrays
                )
                row_indices, arrays, size = [], [], 0
            row_indices.append(row_idx)
            arrays.append(units)
            size += len(units)
    if arrays:
        yield np.repeat(row_indices, list(map(len, arrays))), pa.concat_arrays(arrays)


def count_units(texts: DataFrame, split: Splitter, unit_type: str) -> DataFrame:
    """Count each unit of the (text, train) rows, overall and in training texts. Return (unit, occurrences, trained)."""

    def count_batch_units(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for is_train in True, False:
                for _, units in _iter_unit_chunks(
                    batch["text"].filter(pc.equal(batch["train"], is_train)), split
                ):
                    values, counts = units.value_counts().flatten()
                    train_counts = pc.multiply(counts, int(is_train))
                    yield pa.record_batch(
                        [values, counts, train_counts],
                        ["unit", "occurrences", "trained"],
                    )

    partial_counts = texts.select("text", "train").mapInArrow(
        count_batch_units, f"unit {unit_type}, occurrences long, trained long"
    )
    return materialize(
        partial_counts.groupBy("unit").agg(
            *[F.sum(name).alias(name) for name in ("occurrences", "trained")]
        )
    )


def _collect_frequent_units(table: DataFrame, max_units: int) -> pa.Table:
    """Collect the short units with at least 1 / ``max_units`` of all occurrences. At most ``max_units`` can qualify."""
    total = table.agg(F.sum("occurrences")).first()[0] or 0
    frequent_units = table.filter(
        (F.col("occurrences") >= total / max_units)
        & (F.length("unit") <= _FREQUENT_UNIT_BYTES)
    )
    return (
        frequent_units.selectExpr("unit", "double(trained > 0) AS known", "log10_p")
        .toArrow()
        .combine_chunks()
    )


def _score_frequent(
    texts: pa.Array, split: Splitter, frequent_units: pa.Table
) -> pa.StructArray:
    """Return each text's unit count, the sums over its frequent units, and the list of its remaining units."""
    weights = {
        name: np.append(frequent_units[name], 0.0) for name in ("known", "log10_p")
    }
    sums = {name: np.zeros(len(texts)) for name in (*weights, "units", "rare")}
    rare_units = []
    for row_indices, units in _iter_unit_chunks(texts, split):
        unit_indices = (
            pc.index_in(units, frequent_units["unit"])
            .fill_null(len(frequent_units))
            .to_numpy()
        )
        is_rare = unit_indices == len(frequent_units)
        starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
        for name, weight in weights.items():
            sums[name][row_indices[starts]] += np.add.reduceat(
                weight[unit_indices], starts
            )
        sums["units"][row_indices[starts]] += np.diff(starts, append=len(row_indices))
        sums["rare"] += np.bincount(row_indices[is_rare], minlength=len(texts))
        rare_units.append(units.filter(is_rare))
    offsets = np.append(0, sums["rare"].cumsum()).astype(np.int32)
    sums["rare"] = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare_units))
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))


def score_texts(
    texts: DataFrame, models: list[UnitModel], broadcast_units: int
) -> DataFrame:
    """Replace the ``text`` column with one (units, known, log10_p) struct per model, named after the model.

    ``known`` counts the units that occur in training texts. At most ``broadcast_units`` units are broadcast per model.
    """
    sc = texts.sparkSession.sparkContext
    passthrough_df = texts.drop("text")
    broadcasts = {
        name: (split, sc.broadcast(_collect_frequent_units(table, broadcast_units)))
        for name, split, table in models
    }

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for name, (split, frequent_units) in broadcasts.items():
                batch = batch.append_column(
                    name, _score_frequent(batch["text"], split, frequent_units.value)
                )
            yield batch.drop_columns("text")

    model_ddls = [
        f"{name} struct<known: double, log10_p: double, units: double, rare: array<{dict(table.dtypes)['unit']}>>"
        for name, _, table in models
    ]
    partial_scores = texts.mapInArrow(
        score_batches, ", ".join([passthrough_df.schema.toDDL(), *model_ddls])
    )
    scored = partial_scores = materialize(
        partial_scores.withColumn("row_no", F.monotonically_increasing_id())
    )
    for name, _, table in models:
        rare_scores = (
            partial_scores.select("row_no", F.explode(f"{name}.rare").alias("unit"))
            .join(table.hint("merge"), "unit")
            .groupBy("row_no")
            .agg(
                F.count_if(F.col("trained") > 0).alias("rare_known"),
                F.sum("log10_p").alias("rare_log10_p"),
            )
        )
        total_sql = f"""struct(bigint({name}.units) AS units, bigint({name}.known) + zeroifnull(rare_known) AS known,
            {name}.log10_p + zeroifnull(rare_log10_p) AS log10_p)"""
        scored = scored.join(materialize(rare_scores), "row_no", "left").withColumn(
            name, F.expr(total_sql)
        )
        scored = scored.drop("rare_known", "rare_log10_p")
    return scored.drop("row_no")
