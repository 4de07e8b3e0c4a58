"""Running totals and previous rows over ordered groups of any size.

A window runs within each of a hot group's slices, and every slice is handed a summary of the ones before it.
The rows on a cut take their results from these summaries alone. `slices.in_slices` explains the arguments.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerloom.operators.repeats import repeat_rows
from ledgerloom.operators.skew import GROUP
from ledgerloom.operators.slices import (
    SALT,
    SLICE,
    slice_hot_groups,
    is_boundary_slice,
    with_salt,
)


@dataclass(frozen=True)
class History:
    """Rows grouped by `keys` and ascending by `order`. Each method adds columns and can be chained."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        sample: DataFrame | None = None,
    ) -> "History":
        """Find the hot groups, which runs a small job."""
        sliced = slice_hot_groups(rows, keys, order, sample)
        return (
            cls(rows, keys, order, False)
            if sliced is None
            else cls(with_salt(sliced), keys, order, True)
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self._rows.drop(GROUP, SLICE, SALT)

    def running_sum(self, **values: Column) -> "History":
        """Sum each value over the group up to the row's position. Tied rows share one result."""
        return self._running(
            values, F.sum, lambda before, own: F.coalesce(before + own, own, before)
        )

    def running_max(self, **values: Column) -> "History":
        """The largest non-null value in the group up to the row's position. Tied rows share one result."""
        return self._running(values, F.max, F.greatest)

    def group_sum(self, name: str, value: Column) -> "History":
        """Sum a value over the row's whole group."""
        rows = self._rows.withColumn(name, F.sum(value).over(self._slice()))
        if self._is_cut:
            whole = F.sum(name).over(Window.partitionBy(GROUP))
            rows = self._carry(rows, {name: F.sum(value)}, {name: whole}, F.coalesce)
        return replace(self, _rows=rows)

    def _slice(self) -> WindowSpec:
        return Window.partitionBy(
            *self._keys, *((GROUP, SLICE, SALT) if self._is_cut else ())
        )

    def _running(
        self,
        values: Mapping[str, Column],
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[Column, Column], Column],
    ) -> "History":
        so_far = self._slice().orderBy(*self._order)
        rows = self._rows.withColumns(
            {name: aggregate(value).over(so_far) for name, value in values.items()}
        )
        if self._is_cut:
            through = _slice_window()
            earlier = through.rowsBetween(Window.unboundedPreceding, -1)
            carries = {
                name: F.when(
                    is_boundary_slice(), aggregate(name).over(through)
                ).otherwise(aggregate(name).over(earlier))
                for name in values
            }
            rows = self._carry(
                rows,
                {name: aggregate(value) for name, value in values.items()},
                carries,
                lambda carried, own: F.when(is_boundary_slice(), carried).otherwise(
                    combine(carried, own)
                ),
            )
        return replace(self, _rows=rows)

    def _carry(
        self,
        rows: DataFrame,
        summaries: Mapping[str, Column],
        carries: Mapping[str, Column],
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Summarise each slice, turn the summaries into `carries` and combine these with the rows' own values.

        There are at most three slices per cut, so the broadcast is bounded like the cuts.
        """
        carried = (
            self._rows.filter(F.col(GROUP).isNotNull())
            .groupBy(GROUP, SLICE)
            .agg(*(summary.alias(name) for name, summary in summaries.items()))
            .select(
                GROUP,
                SLICE,
                *(carry.alias(f"_carried_{name}") for name, carry in carries.items()),
            )
        )
        types = dict(rows.dtypes)
        combined = {
            name: combine(F.col(f"_carried_{name}"), F.col(name)).cast(types[name])
            for name in carries
        }
        return (
            rows.join(F.broadcast(carried), [GROUP, SLICE], "left")
            .withColumns(combined)
            .select(rows.columns)
        )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Each row's `keys` and `order`, with the `order` of the row before it as the struct `previous`.

    Equal rows follow each other.
    """
    rows = rows.select(*keys, *order)
    position = F.struct(*order)
    sliced = slice_hot_groups(rows, keys, order, sample)
    if sliced is None:
        return rows.withColumn(
            "previous", F.lag(position).over(Window.partitionBy(*keys).orderBy(*order))
        )

    summaries = (
        sliced.filter(F.col(GROUP).isNotNull())
        .groupBy(GROUP, SLICE, *keys)
        .agg(F.max(position).alias("_last"), F.count("*").alias("_size"))
        .withColumn("_before", F.lag("_last").over(_slice_window()))
    )
    # Bounded like the cuts, and used twice.
    slices = rows.sparkSession.createDataFrame(
        summaries.toArrow(), summaries.schema.toNullable()
    )

    within_slice = F.lag(position).over(
        Window.partitionBy(*keys, SLICE).orderBy(*order)
    )
    between_cuts = (
        sliced.filter(~is_boundary_slice())
        .withColumn("previous", within_slice)
        .join(
            F.broadcast(slices.select(GROUP, SLICE, "_before")), [GROUP, SLICE], "left"
        )
        .select(*rows.columns, F.coalesce("previous", "_before").alias("previous"))
    )
    first_and_rest = F.stack(
        F.lit(2), "_before", F.lit(1).cast("long"), "_last", F.col("_size") - 1
    )
    on_cuts = slices.filter(is_boundary_slice()).select(
        *keys, "_last.*", first_and_rest.alias("previous", "_copies")
    )
    return between_cuts.unionByName(repeat_rows(on_cuts, "_copies"))


def totals_as_of(
    probes: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    at: str,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Give each probe the sums of its group's changes up to and including its position `at`.

    Every other column of `changes` is summed, and is 0 where nothing came before. This answers range
    questions in one sweep, without pairing a probe with each row in its range.
    """
    measures = [name for name in changes.columns if name not in (*keys, at)]
    events = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        changes, allowMissingColumns=True
    )
    history = History.of(events, keys, [at], sample)
    swept = history.running_sum(**{name: F.zeroifnull(name) for name in measures}).rows
    return swept.filter("_is_probe").drop("_is_probe")


def _slice_window() -> WindowSpec:
    return Window.partitionBy(GROUP).orderBy(SLICE)
