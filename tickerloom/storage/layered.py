"""Merge-on-read Parquet tables whose update cost scales with the change, not the table size."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import reduce
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit
from pyspark.sql.types import StructType

from tickerloom.frames import create_empty_df
from tickerloom.storage import files
from tickerloom.storage.sinks import (
    MONTH_COLUMN,
    sorted_writer,
    range_partitioned_writer,
    with_month,
    write_by_month,
)

Transform = Callable[[DataFrame], DataFrame]

# Caps the size of the broadcast bitmap of replaced keys.
_BITMAP_WORDS = 1 << 21


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class _Layer(NamedTuple):
    """A manifest entry. `replaces` names the subdirectory of the keys it supersedes, if any."""

    slot: str
    size: int
    replaces: str | None


@dataclass(frozen=True)
class LayeredTable:
    """A single-writer table of a base layer and delta layers, each a Parquet directory.

    Each update writes one layer, which is committed once the `_layers.json` manifest lists it, so
    a failure at any point leaves the table consistent. Reads merge the layers: rows are dropped if
    a later layer replaced their `key`, and appended rows are combined by `settle`. Above
    `max_layers`, the newest layers of similar size are compacted, so that a row is rewritten only
    a logarithmic number of times.

    Files are sorted by `order`, defaulting to the key. With `order` or `by_month`, each layer is
    also range-partitioned across its files, which costs a shuffle but speeds up lookups. Above
    `large_bytes`, only rows that may have been replaced are joined with the replaced keys.

    Layer directories are immutable, and a DataFrame from `read` stays valid for `grace` further
    updates. After that, obsolete layers written by this instance are deleted. Layers from earlier
    runs are never deleted; `unused_folders` lists the obsolete ones.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str] = ()
    settle: Transform | None = None
    by_month: bool = False
    order: Sequence[str] = ()
    max_layers: int = 8
    grace: int = 8
    large_bytes: int = 64 << 20
    # For each layer written by this instance, the number of updates since it left the manifest.
    _own: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether at least one write has been committed."""
        return files.exists(self.spark, self._list_path)

    def size(self) -> int:
        """Return the total size of the active layers in bytes."""
        return sum(layer.size for layer in self._layers())

    def read(
        self,
        start_date: date | None = None,
        end_date: date | None = None,
        key_filter: Transform | None = None,
    ) -> DataFrame:
        """Read the table, optionally within an inclusive date range. An unwritten table is empty.

        `key_filter` is applied before the layers are merged, which is cheaper than filtering after.
        """

        def apply_filters(rows: DataFrame) -> DataFrame:
            for bound, op in ((start_date, ">="), (end_date, "<=")):
                if bound:
                    rows = rows.filter(f"date {op} DATE '{bound}'")
                if bound and self.by_month:
                    rows = rows.filter(f"{MONTH_COLUMN} {op} '{bound.isoformat()[:7]}'")
            return key_filter(rows) if key_filter else rows

        return self._resolve(self._layers(), apply_filters)

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the whole table. `rows` may be derived from the table itself."""
        self._publish([self._write(rows)])
        self._tidy()

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading existing data. Set `settle` on the table to deduplicate."""
        self._add(self._write(self.settle(rows) if self.settle else rows))

    def append_thinned(self, rows: DataFrame) -> None:
        """Append rows with few duplicates to a month-partitioned table in one shuffle, not two.

        The table's `settle` must keep the month column as one of its grouping keys.
        """
        self._add(self._write(rows, combine=self.settle))

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing any existing rows with the same key."""
        self._add(self._write(rows)._replace(replaces="rows"))

    def replace(self, keys_df: DataFrame, rows: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `rows`, which must also match `keys_df`."""
        self._add(self._write(rows, keys_df if self.exists() else None))

    def unused_folders(self) -> list[str]:
        """List unreferenced layer directories, safe to delete while no reader or writer is active."""
        active_suffixes = tuple(f"/layer-{layer.slot}" for layer in self._layers())
        names = files.list_dir(self.spark, self.path) if self.exists() else []
        layer_dirs = (
            f"{self.path}/{name}" for name in names if name.startswith("layer-")
        )
        return sorted(
            layer_dir
            for layer_dir in layer_dirs
            if not layer_dir.endswith(active_suffixes)
        )

    @property
    def _list_path(self) -> str:
        return f"{self.path}/_layers.json"

    def _folder(self, layer_id: str) -> str:
        return f"{self.path}/layer-{layer_id}"

    def _layers(self) -> list[_Layer]:
        manifest = (
            json.loads(files.read_text(self.spark, self._list_path))
            if self.exists()
            else []
        )
        return [_Layer(**entry) for entry in manifest]

    def _publish(self, layers: list[_Layer]) -> None:
        files.write_text(
            self.spark,
            self._list_path,
            json.dumps([layer._asdict() for layer in layers]),
        )

    def _add(self, new_layer: _Layer) -> None:
        layers = [*self._layers(), new_layer]
        self._publish(layers)
        if len(layers) > self.max_layers:
            retained, to_compact = layers[:-2], layers[-2:]
            while retained and retained[-1].size <= 2 * sum(
                layer.size for layer in to_compact
            ):
                to_compact.insert(0, retained.pop())
            keys_df = self._replaced_keys(to_compact) if retained else None
            self._publish([*retained, self._write(self._resolve(to_compact), keys_df)])
        self._tidy()

    def _tidy(self) -> None:
        active_ids = {layer.slot for layer in self._layers()}
        for layer_id in self._own.keys() - active_ids:
            self._own[layer_id] += 1
            if self._own[layer_id] > self.grace:
                fs, hadoop_path = files.resolve_path(self.spark, self._folder(layer_id))
                fs.delete(hadoop_path, True)
                del self._own[layer_id]

    def _write(
        self,
        rows: DataFrame,
        keys_df: DataFrame | None = None,
        combine: Transform = _identity,
    ) -> _Layer:
        layer_id = uuid4().hex
        sort_columns = self.order or self.key
        layer_dir, self._own[layer_id] = self._folder(layer_id), 0
        rows = rows.select(StructType.fromDDL(self.schema).names)
        if self.by_month:
            write_by_month(rows, f"{layer_dir}/rows", sort_columns, combine)
        elif self.order:
            range_partitioned_writer(rows, sort_columns).parquet(f"{layer_dir}/rows")
        else:
            (sorted_writer(rows, sort_columns) if sort_columns else rows.write).parquet(
                f"{layer_dir}/rows"
            )
        size_bytes = files.size(self.spark, f"{layer_dir}/rows")
        if keys_df is None:
            return _Layer(layer_id, size_bytes, None)
        sorted_writer(keys_df.select(*self.key), self.key).parquet(f"{layer_dir}/keys")
        return _Layer(
            layer_id, size_bytes + files.size(self.spark, f"{layer_dir}/keys"), "keys"
        )

    def _resolve(
        self, layers: list[_Layer], apply_filters: Transform = _identity
    ) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, self.schema)
        rows = apply_filters(
            _union_all([self._scan(layer, "rows", i) for i, layer in enumerate(layers)])
        )
        updates = [layers[0]._replace(replaces=None), *layers[1:]]
        replaced_keys_df = self._replaced_keys(
            updates, apply_filters if "date" in self.key else _identity
        )
        if replaced_keys_df is not None:
            is_large = sum(layer.size for layer in layers) > self.large_bytes
            rows = (self._sifted_visible if is_large else self._visible)(
                rows, replaced_keys_df
            )
        columns = StructType.fromDDL(self.schema).names
        if not self.settle or len(layers) == 1:
            return rows.select(columns)
        needs_merge = (
            col(MONTH_COLUMN).isin(self._shared_months(layers))
            if self.by_month
            else lit(True)
        )
        merged_df = self.settle(rows.filter(needs_merge).select(columns))
        return rows.filter(~needs_merge).select(columns).unionByName(merged_df)

    def _visible(self, rows: DataFrame, replaced_keys_df: DataFrame) -> DataFrame:
        """Return the rows whose key has not been replaced by a later layer."""
        joined_df = rows.join(replaced_keys_df, list(self.key), "left")
        return joined_df.filter(
            "replaced_in IS NULL OR layer_no >= replaced_in"
        ).select(rows.columns)

    def _sifted_visible(
        self, rows: DataFrame, replaced_keys_df: DataFrame
    ) -> DataFrame:
        """Like `_visible`, but rows ruled out by a Bloom filter of the keys skip the shuffle."""
        hash_sql = f"xxhash64({', '.join(self.key)})"
        word_index_sql = f"shiftright({hash_sql}, 6) & {_BITMAP_WORDS - 1}"
        bit_mask_sql = f"shiftleft(1L, int({hash_sql} & 63))"
        bitmap_df = replaced_keys_df.groupBy(expr(f"{word_index_sql} AS _word")).agg(
            expr(f"bit_or({bit_mask_sql}) AS _bits")
        )
        is_bit_set = expr(
            f"({word_index_sql}) = _word AND (_bits & {bit_mask_sql}) != 0"
        )
        unmatched_df, maybe_replaced_df = (
            rows.join(broadcast(bitmap_df), is_bit_set, how)
            for how in ("left_anti", "left_semi")
        )
        return unmatched_df.unionByName(
            self._visible(maybe_replaced_df, replaced_keys_df)
        )

    def _shared_months(self, layers: list[_Layer]) -> list[str]:
        """Return the months present in multiple layers. The others were already merged on write."""
        listings = (
            files.list_dir(self.spark, f"{self._folder(layer.slot)}/rows")
            for layer in layers
        )
        month_counts = Counter(
            name.partition("=")[2] for listing in listings for name in listing
        )
        return [
            month for month, n_layers in month_counts.items() if month and n_layers > 1
        ]

    def _replaced_keys(
        self, layers: list[_Layer], apply_filters: Transform = _identity
    ) -> DataFrame | None:
        """Return each replaced key with the index of the last layer that replaces it."""
        key_dfs = [
            self._scan(layer, layer.replaces, i)
            for i, layer in enumerate(layers)
            if layer.replaces
        ]
        last_layer_no = F.max("layer_no").alias("replaced_in")
        return (
            apply_filters(_union_all(key_dfs)).groupBy(*self.key).agg(last_layer_no)
            if key_dfs
            else None
        )

    def _scan(self, layer: _Layer, subdir: str, layer_no: int) -> DataFrame:
        schema = (
            f"{self.schema}, {MONTH_COLUMN} string" if self.by_month else self.schema
        )
        rows = self.spark.read.schema(schema).parquet(
            f"{self._folder(layer.slot)}/{subdir}"
        )
        rows = with_month(rows) if self.by_month and subdir == "keys" else rows
        return rows.withColumn("layer_no", lit(layer_no))


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
