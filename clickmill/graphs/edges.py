"""An edge table for iterative joins with changing node values."""

import math
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmill.scaling.joins import (
    find_hot_keys,
    numeric_rows_fit_broadcast,
    salted_join,
)
from clickmill.session import snapshot


class Edges:
    """Materialized edges from ``source`` to ``target``.

    Node values use shuffle joins, and hubs are detected once and salted in each join. A broadcast
    join would collect all node values in a single process on every iteration.
    """

    def __init__(self, edges: DataFrame):
        # This sort order compresses well when the edges are shuffled by source.
        self.table = snapshot(
            edges.hint("rebalance", "source").sortWithinPartitions("source", "target")
        )
        self._n_nodes = (
            self.table.select(F.explode(F.array("source", "target"))).distinct().count()
        )

    @cached_property
    def hubs(self) -> dict[int, int]:
        """Source nodes with too many edges for one task, as returned by ``find_hot_keys``."""
        return find_hot_keys(self.table, ["source"])

    def attach(
        self,
        df: DataFrame,
        values: DataFrame,
        join_key: str,
        hot_keys: Mapping[int, int] | None = None,
    ) -> DataFrame:
        """Join ``df`` with ``values``, whose row count must not exceed the node count.

        Eagerly counts the keys of ``df`` to detect skew unless ``hot_keys`` is provided.
        """
        n_partitions = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # A hash join avoids a sort, but only a sort-merge join can spill if a task's values exceed its memory.
        fits_in_memory = numeric_rows_fit_broadcast(
            values, math.ceil(self._n_nodes / n_partitions)
        )
        values = values.hint("shuffle_hash" if fits_in_memory else "merge")
        hot_keys = find_hot_keys(df, [join_key]) if hot_keys is None else hot_keys
        if hot_keys:
            return salted_join(df, values, [join_key], hot=hot_keys)
        # Unlike a null-safe join, a plain equi-join reuses either side's existing partitioning.
        return df.join(values, join_key)

    def carry(self, values: DataFrame) -> DataFrame:
        """Join each edge with the row of ``values`` whose ``node`` matches its source."""
        return self.attach(
            self.table, values.withColumnRenamed("node", "source"), "source", self.hubs
        )
