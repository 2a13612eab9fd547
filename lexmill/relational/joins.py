"""Joins that stay balanced when a few keys hold most of the rows.

Vocabularies, casts and catalogues grow with the data, so nothing is broadcast on trust: a table is
measured first, and every join has another way for a table beyond the budget. Pass tables that are
cheap to scan, such as stored or materialized ones, because measuring reads them once.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from lexmill.functions.numeric import total
from lexmill.limits import BROADCAST_BYTES
from lexmill.relational.partitions import get_shuffle_partitions
from lexmill.storage.scratch import materialize

_WORD_BYTES = 8
_ROW_OVERHEAD_BYTES = 64
# Salts land on tasks by their hash, so it takes several for each task to load them evenly.
_SALTS_PER_TASK = 8


def fits_broadcast(table: DataFrame, budget_share: float = 1.0) -> bool:
    """Measure a table against the broadcast budget, or against a share of it."""
    n_bytes = table.agg(total(_estimate_row_bytes(table))).first()[0]
    return n_bytes <= budget_share * BROADCAST_BYTES.value(table.sparkSession)


def with_join_hint(table: DataFrame) -> DataFrame:
    """Mark a table for a broadcast if it fits and for a shuffle if not, for keys without skew."""
    return F.broadcast(table) if fits_broadcast(table) else with_merge_hint(table)


def with_merge_hint(table: DataFrame) -> DataFrame:
    """Mark a table for a sort-merge join, so that no size estimate can get it broadcast."""
    return table.hint("merge")


def prefilter_by_keys(table: DataFrame, rows: DataFrame, on: str) -> DataFrame:
    """A large table without the keys that ``rows`` lack, if those rows' keys can be broadcast.

    A small batch then scans a stored table instead of shuffling it. A large one gets all of it.
    """
    keys = rows.select(on)
    return table.join(F.broadcast(keys), on, "semi") if fits_broadcast(keys) else table


class SkewAwareLookup:
    """A table that is joined to many rows, of which any share may have the same key.

    A table that fits the budget is broadcast. Of a larger one, only the hot keys are: those whose
    share of the rows is at least their share of the budget. Shares add up to one, so the hot part
    always fits. Its rows are joined where they lie, and only the long tail is shuffled. A key that
    is heavy on both sides is salted: its rows are dealt over many tasks, and each of those gets a
    copy of the key's part of the table.

    ``traffic`` has one row per key, with the key columns and ``n``, the number of rows to expect.
    It is only read if the table is too large; without it, the rows are counted in an extra pass.
    Where most keys meet only a row or two, a large broadcast saves little; a ``budget_share`` below
    1 then keeps it small.
    """

    def __init__(
        self,
        table: DataFrame,
        on: str | Sequence[str],
        traffic: DataFrame | None = None,
        budget_share: float = 1.0,
    ):
        self._table = table
        self._on = [on] if isinstance(on, str) else list(on)
        self._budget = budget_share * BROADCAST_BYTES.value(table.sparkSession)
        self.fits = fits_broadcast(table, budget_share)
        self._hot_keys = (
            None if self.fits or traffic is None else self._find_hot_keys(traffic)
        )

    def with_values(self, table: DataFrame) -> SkewAwareLookup:
        """The lookup for a table of the same keys and row sizes, without measuring again."""
        other = copy.copy(self)
        other._table = table
        return other

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """``rows.join(table, on, how)`` for an ``inner``, ``left``, ``semi`` or ``anti`` join."""
        on, table = self._on, self._table
        if self.fits:
            return rows.join(F.broadcast(table), on, how)
        light, heavy = self._hot_keys or self._find_hot_keys(
            materialize(rows.groupBy(*on).agg(F.count("*").alias("n")))
        )
        hot = rows.join(light, on, "semi").join(
            F.broadcast(table.join(light, on, "semi")), on, how
        )
        rest = rows.join(light, on, "anti")
        if heavy is None:
            return hot.unionByName(rest.join(with_merge_hint(table), on, how))

        salts = F.coalesce("_salts", F.lit(1))
        hashable = [f"`{name}`" for name, kind in rows.dtypes if "map<" not in kind]
        rest = rest.join(heavy, on, "left").withColumn(
            "_salt", F.pmod(F.hash(*hashable), salts)
        )
        copies = table.join(heavy, on, "left")
        copies = copies.withColumn("_salt", F.explode(F.sequence(F.lit(0), salts - 1)))
        salted = rest.drop("_salts").join(
            with_merge_hint(copies.drop("_salts")), [*on, "_salt"], how
        )
        return hot.unionByName(salted.drop("_salt"))

    def _find_hot_keys(self, traffic: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """The hot keys to broadcast, and those to salt with their ``_salts``, if there are any."""
        on, table = self._on, self._table
        tasks = get_shuffle_partitions(table.sparkSession)
        n_rows = max(traffic.agg(total("n")).first()[0], 1)
        share = F.col("n") / n_rows
        key_bytes = _estimate_row_bytes(traffic.select(*on))
        allowance = share * self._budget
        busy = traffic.filter(
            (key_bytes <= allowance) | (share * _SALTS_PER_TASK * tasks >= 1)
        )
        demand = busy.select(
            *on, "n", F.lit(0).alias("_rows"), key_bytes.alias("_bytes")
        )
        supply = table.join(F.broadcast(busy.select(*on)), on, "semi").select(
            *on,
            F.lit(0).alias("n"),
            F.lit(1).alias("_rows"),
            _estimate_row_bytes(table).alias("_bytes"),
        )
        sums = [F.sum(name).alias(name) for name in ("n", "_rows", "_bytes")]
        keys = materialize(demand.unionByName(supply).groupBy(*on).agg(*sums))

        is_light = F.col("_bytes") <= allowance
        light = F.broadcast(keys.filter(is_light).select(*on))
        output = F.col("n").cast("double") * F.greatest("_rows", F.lit(1))
        heavy_output = keys.filter(~is_light).agg(total(output)).first()[0]
        if not heavy_output:
            return light, None
        load = F.greatest(share, output / max(heavy_output, n_rows))
        salts = F.least(F.ceil(load * _SALTS_PER_TASK * tasks), "n").cast("int")
        return light, F.broadcast(
            keys.filter(~is_light).select(*on, salts.alias("_salts"))
        )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    traffic: DataFrame | None = None,
) -> DataFrame:
    """Join once through a :class:`Lookup`."""
    return SkewAwareLookup(table, on, traffic).join(rows, how)


def _estimate_row_bytes(table: DataFrame) -> Column:
    """A generous size for each row in a broadcast hash table."""
    sizes = [f"{_ROW_OVERHEAD_BYTES + _WORD_BYTES * len(table.schema)}L"]
    for field in table.schema:
        name, kind = f"`{field.name}`", field.dataType
        if isinstance(kind, (StringType, BinaryType)):
            extra = f"octet_length({name})"
        elif isinstance(kind, AtomicType):
            continue
        elif isinstance(kind, ArrayType) and isinstance(kind.elementType, NumericType):
            extra = f"{_WORD_BYTES}L * array_size({name})"
        else:
            extra = f"4L * octet_length(to_json({name}))"
        sizes.append(f"coalesce({extra} + {_WORD_BYTES}L, 0)")
    return F.expr(" + ".join(sizes))
