"""Tables that take small changes: a batch adds a layer of files, readers merge the layers.

A batch writes about its own size, whatever the size of the table. It has a number, and a batch
that is repeated after a stop replaces its own layer only, so nothing is lost or added twice.
`compact` folds all layers into a new base; readers see it once it is complete and published.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.sources.tables import TableStore


class LayeredTable:
    """The table `name` of a store.

    `merge` turns the rows of all layers, with the number of their layer in `batch`, into the rows of
    the table. Merging layers in steps must give what merging them at once gives.
    """

    def __init__(self, store: TableStore, name: str, schema: T.StructType, merge: Callable[[DataFrame], DataFrame]):
        self.store, self.name, self.schema, self.merge = store, name, schema, merge
        self.layered = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])

    def _layer(self, batch: int) -> str:
        return f"{self.name}/layers/batch={batch}"

    def add(self, batch: int, rows: DataFrame) -> DataFrame:
        """Write the layer of a batch, in place of one that the same batch wrote before; its rows."""
        self.store.overwrite(self._layer(batch), rows.select(*self.schema.names))
        return self.store.read(self._layer(batch), self.schema)

    def _base(self) -> tuple[str | None, int]:
        """The current base, and the last batch that it holds."""
        version = self.store.current_version(f"{self.name}/base")
        return version, -1 if version is None else int(version.rsplit("-", 1)[1])

    def read(self, before: int | None = None) -> DataFrame:
        """The table; with `before`, as it was before that batch, which the base must not hold yet."""
        version, folded = self._base()
        layers = self.store.read_if_any(f"{self.name}/layers", self.layered).where(F.col("batch") > folded)
        if before is not None:
            layers = layers.where(F.col("batch") < before)
        if version is not None:
            base = self.store.read_version(f"{self.name}/base", version, self.schema)
            layers = layers.unionByName(base.withColumn("batch", F.lit(folded).cast("long")))
        return self.merge(layers).select(*self.schema.names)

    def waiting(self) -> list[int]:
        """The batches that the base does not hold yet."""
        layers = self.store.read_if_any(f"{self.name}/layers", self.layered).where(F.col("batch") > self._base()[1])
        return sorted(r[0] for r in layers.select("batch").distinct().collect())

    def compact(self, most: int = 0) -> bool:
        """Fold all layers into a new base if more than `most` wait; whether there was anything to do.

        Layers that were folded stay for whoever still reads them; `release` removes them.
        """
        waiting = self.waiting()
        if len(waiting) <= most:
            return False
        name = f"{self.name}/base"
        self.store.mark_published(name, self.store.write_version(name, self.read(before=waiting[-1] + 1), waiting[-1]))
        return True

    def release(self) -> None:
        """Remove the layers and bases, of those written by this store object, that no new reader needs."""
        self.store.keep_versions(1, [f"{self.name}/base"])
        for batch in range(self._base()[1] + 1):
            self.store.remove(self._layer(batch))
