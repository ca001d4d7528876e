"""Jaccard similarity self-join on word n-gram sets, using a blocked sparse matrix product.

Pairwise intersection sizes are the product of the incidence matrix with its transpose. The product
is computed in tiles, and bounds derived from set sizes prune tiles that cannot contain a match. At
threshold t, a set of size s must share at least t * s n-grams with any match. Therefore:

- Rows that share fewer n-grams with all other rows combined are excluded from every tile.
- Prefix filtering: with columns ordered by ascending frequency, two matching rows each have at
  least t * s n-grams at or after their first shared column. Columns meeting this bound form a
  row's prefix (`anchors`). Two blocks of rows are multiplied only if they share a prefix column
  and enough n-grams remain after it for their set sizes.

Similar rows usually land in the same block, so diagonal tiles are computed first. Off-diagonal
tiles are then needed only for rows that are not yet connected. No connection is missed, and the
cost of a large cluster of near-duplicates is roughly linear rather than quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    pmod,
    size,
    xxhash64,
)

from tickerloom.frames import aggregate_by
from tickerloom.llm.components import connected_components
from tickerloom.llm.incidence import assign_row_ids, build_incidence_matrix
from tickerloom.llm.joins import (
    join_skewed,
    look_up,
    get_shuffle_partitions,
    prefilter_by_bitmap,
)
from tickerloom.llm.tile_product import min_component_labels
from tickerloom.storage.scratch import keeping_result_only, stage

_TILE_KEY = ["left_block", "right_block"]
# When sizing blocks, a row with more entries than this counts as multiple rows.
_ENTRIES_PER_ROW = 1024
_REPLICATED_ROWS = 8


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match if the Jaccard similarity of their shingle sets is at least `percent`.

    `block_entries` and `block_rows` set the column and row block sizes and do not affect results.
    """

    shingle_words: int = 5
    percent: int = 80
    block_entries: int = 1 << 20
    block_rows: int = 512

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be at least 1 and percent from 1 to 100"
            )


@keeping_result_only
def similar_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `group_size`.

    There is one output row per input row. `component_id` is the minimum `doc_id` in the connected
    component. Texts are never truncated, and a text with too few words forms a single shingle. Null
    texts and texts without words have no shingles and match nothing. The threshold is inclusive.
    Each row is clustered by its own text, even with a duplicate or null id, and a component with
    only null ids has a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    rows = assign_row_ids(documents, settings.shingle_words)
    # Deduplicate identical shingle sets into one matrix row.
    aggs = {"row": "min(row)", "first_id": "min(doc_id)", "load": "count(*)"}
    sets = stage(
        aggregate_by(rows.filter("size > 0"), ["digest", "size"], aggs), "distinct-sets"
    )
    entries = build_incidence_matrix(
        rows, settings.shingle_words, settings.block_entries
    )
    roots = _find_components(
        _build_candidate_vectors(entries, sets, settings.percent), settings
    )

    members = sets.join(roots, "row", "left").filter("root IS NOT NULL OR load > 1")
    members = stage(members.withColumn("root", coalesce("root", "row")), "grouped-sets")
    aggs = {
        "component_id": "min(first_id)",
        "group_size": "sum(load)",
        "load": "count(*)",
    }
    groups = stage(aggregate_by(members, ["root"], aggs), "groups")
    members = look_up(members, groups, ["root"], ["row"]).select("digest", *aggs)
    return look_up(
        rows.drop("text"), stage(members, "members"), ["digest"], ["row"]
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _build_candidate_vectors(
    entries: DataFrame, sets: DataFrame, threshold_pct: int
) -> DataFrame:
    """Stage the `columns`, `weights` and `anchors` of rows that share enough n-grams to match.

    `anchors` holds the prefix columns. Each one's `reach` is the largest set size the row can match
    if that is the first shared column. `home` is the blocking key: a prefix column that similar
    rows are likely to select too.
    """
    shared_counts = aggregate_by(entries, ["row"], {"shared": "sum(weight)"})
    candidates = sets.join(shared_counts, "row").filter(
        f"100 * shared >= {threshold_pct} * size"
    )
    candidates = stage(candidates.select("row", "size"), "hopeful-rows")
    candidate_entries = prefilter_by_bitmap(entries, candidates, "row")
    candidate_entries = aggregate_by(
        candidate_entries, ["row", "n_rows", "column"], {"weight": "sum(weight)"}
    )

    suffix_window = Window.partitionBy("row").orderBy(desc("n_rows"), desc("column"))
    ranked = candidate_entries.join(candidates, "row").withColumn(
        "rest", F.sum("weight").over(suffix_window)
    )
    in_prefix = f"100 * rest >= {threshold_pct} * size"
    max_match_size = f"rest * {100 + threshold_pct} DIV {threshold_pct} - size AS reach"
    # Weight the MinHash towards frequent prefix columns, since those are worth their own block.
    weighted_hash = "shiftrightunsigned(xxhash64(column), 1) / n_rows"
    aggs = {
        "entries": "collect_list(struct(column, weight))",
        "anchors": f"collect_list(IF({in_prefix}, struct(column, {max_match_size}), NULL))",
        "home": f"min_by(column, IF({in_prefix}, {weighted_hash}, NULL))",
    }
    vectors = aggregate_by(ranked, ["row", "size"], aggs).selectExpr(
        "row",
        "size",
        "home",
        "anchors",
        "entries.column AS columns",
        "entries.weight AS weights",
    )
    row_cost = ceil(size("columns") / _ENTRIES_PER_ROW)
    return stage(vectors.withColumn("bulk", row_cost), "linkable-rows")


def _find_components(vectors: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return each `row` with a `root` that identifies its connected component."""
    local_labels = stage(_label_diagonal_blocks(vectors, settings), "diagonal-parts")
    tiles = _build_cross_component_tiles(
        vectors.join(local_labels, "row"), settings.block_rows
    )
    edges = _multiply_tiles(tiles, vectors, settings.percent).selectExpr(
        "label AS a", "least AS b"
    )
    roots = connected_components(edges).withColumnRenamed("node", "label")
    roots = stage(
        aggregate_by(local_labels, ["label"], {"load": "count(*)"}).join(
            roots, "label"
        ),
        "roots",
    )
    with_roots = look_up(local_labels, roots, ["label"], ["row"])
    return with_roots.selectExpr("row", "coalesce(root, label) AS root")


def _label_diagonal_blocks(vectors: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each `row` a `block` and a `label`. Rows with the same label are connected.

    A few rows of each skewed blocking key are replicated to all of its blocks. Their negative
    labels take precedence, so a cluster that spans many blocks gets a single label.
    """
    skewed_groups = _find_skewed_groups(vectors, settings.block_rows)
    primary_rows = _assign_blocks(vectors, skewed_groups).selectExpr(
        "row", "row AS label", "block"
    )
    replica_rows = (
        skewed_groups.selectExpr("home", "n_lanes", "explode(guests) AS row")
        .withColumn("lane", explode(expr("sequence(0L, n_lanes - 1)")))
        .selectExpr("row", "-1 - row AS label", "xxhash64(home, lane) AS block")
    )
    tiles = primary_rows.union(replica_rows).withColumns(
        {
            **dict.fromkeys(_TILE_KEY, col("block")),
            "is_left": lit(True),
            "is_right": lit(True),
        }
    )
    labelled = _multiply_tiles(tiles, vectors, settings.percent).filter("label >= 0")
    return labelled.selectExpr("row", "left_block AS block", "least AS label")


def _build_cross_component_tiles(vectors: DataFrame, block_rows: int) -> DataFrame:
    """Assign each row once to every tile where size bounds allow a match with a different label.

    For each prefix column, the left side holds the rows without its most frequent label, and the
    right side holds all of its rows.
    """
    prefixes = vectors.select(
        "row", "size", "home", "bulk", "block", "label", inline("anchors")
    )
    label_counts = aggregate_by(prefixes, ["column", "label"], {"n": "count(*)"})
    aggs = {
        "commonest": "max(struct(n, label)).label",
        "n_labels": "count(*)",
        "load": "sum(n)",
    }
    multi_label_cols = stage(
        aggregate_by(label_counts, ["column"], aggs).filter("n_labels > 1"), "divided"
    )
    unresolved = look_up(prefixes, multi_label_cols, ["column"], ["row"]).filter(
        "commonest IS NOT NULL"
    )
    unresolved = stage(unresolved, "unsettled-anchors")

    minority_rows = unresolved.filter("label != commonest")
    skewed_groups = _find_skewed_groups(
        minority_rows.select("row", "home", "bulk").distinct(), block_rows
    )
    sides = _assign_blocks(minority_rows, skewed_groups).withColumn(
        "is_left", lit(True)
    )
    sides = sides.unionByName(unresolved.withColumn("is_left", lit(False)))
    bound_aggs = {"least_size": "min(size)", "most_reach": "max(reach)"}
    block_bounds = aggregate_by(sides, ["column", "is_left", "block"], bound_aggs)
    block_bounds = block_bounds.selectExpr(
        "column", "NOT is_left AS is_left", "block AS other", *bound_aggs
    )
    return (
        join_skewed(
            sides, stage(block_bounds, "block-anchors"), ["column", "is_left"], ["row"]
        )
        .filter("size <= most_reach AND least_size <= reach")
        .selectExpr(
            "row",
            "label",
            "IF(is_left, block, other) AS left_block",
            "IF(is_left, other, block) AS right_block",
            "is_left",
            "NOT is_left AS is_right",
        )
        .distinct()
    )


def _multiply_tiles(
    tiles: DataFrame, vectors: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return each row of `tiles` with the minimum label (`least`) of its component in that tile."""

    def relabel(tile: pa.Table) -> pa.Table:
        min_labels = pa.array(min_component_labels(tile, threshold_pct))
        return tile.select(["row", "label", "left_block"]).append_column(
            "least", min_labels
        )

    tile_vectors = tiles.join(
        vectors.select("row", "size", "columns", "weights"), "row"
    )
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce these partitions.
    by_tile = tile_vectors.repartition(
        get_shuffle_partitions(tiles.sparkSession), *_TILE_KEY
    ).groupBy(*_TILE_KEY)
    return by_tile.applyInArrow(
        relabel, "row long, label long, left_block long, least long"
    )


def _find_skewed_groups(rows: DataFrame, block_rows: int) -> DataFrame:
    """Find blocking keys that need multiple blocks, with the block count and sampled rows (`guests`)."""
    sample_sql = ", ".join(
        f"min_by(row, xxhash64(row, {seed}))" for seed in range(_REPLICATED_ROWS)
    )
    aggs = {
        "n_lanes": f"ceil(sum(bulk) / {block_rows})",
        "guests": f"array({sample_sql})",
        "load": "count(*)",
    }
    return stage(
        aggregate_by(rows, ["home"], aggs).filter("n_lanes > 1"), "crowded-homes"
    )


def _assign_blocks(rows: DataFrame, skewed_groups: DataFrame) -> DataFrame:
    salt = coalesce(pmod(xxhash64("row"), "n_lanes"), lit(0))
    joined_df = look_up(rows, skewed_groups.drop("guests"), ["home"], ["row"])
    return joined_df.withColumn("block", xxhash64("home", salt)).drop("n_lanes")
