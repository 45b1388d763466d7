"""Operators that determine which stored pages belong to a download. Inputs have one row per download and ``page``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import lookup
from ledgerloom.operators.running import add_exclusive_prefix_sums
from ledgerloom.plans.scratch import ScratchSpace

PAGES_PER_BLOCK = 256


def replay_pagination(
    pages: DataFrame, keys: Sequence[str], pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Replay a client that reads pages sequentially from 1 until one is missing, unreadable or empty.

    ``record_count`` is the number of records in a page, or null if it is unreadable. Adds ``reached``, which is
    true if every earlier page has records, and ``records_before``, the total record count of the earlier pages.
    """
    record_count = "if(page >= 1, record_count, NULL)"
    sums = {
        "records_before": record_count,
        "_filled_before": f"int({record_count} > 0)",
    }
    with_prefix_sums = add_exclusive_prefix_sums(
        pages, keys, "page", f"page DIV {pages_per_block:d}", sums
    )
    return with_prefix_sums.selectExpr(
        "*", "_filled_before = page - 1L AS reached"
    ).drop("_filled_before")


def explode_numbered_records(
    pages: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Explode the ``records`` of sequentially reachable pages into one row per ``record`` with a 1-based ``row_no``."""
    with_counts = pages.filter("page >= 1").selectExpr(
        "*", "array_size(records) AS record_count"
    )
    return (
        replay_pagination(with_counts, keys)
        .filter("reached")
        .selectExpr(
            *keys,
            *columns,
            "records_before",
            "posexplode(records) AS (position, record)",
        )
        .selectExpr(
            *keys, "records_before + position + 1 AS row_no", *columns, "record"
        )
    )


def follow_page_links(
    pages: DataFrame, keys: Sequence[str], pages_per_block: int = PAGES_PER_BLOCK
) -> DataFrame:
    """Return the pages reachable from page 0 via ``next_page``, stopping at any link that does not point forward.

    Links are first resolved within blocks of consecutive page numbers, which bounds row size and handles most
    downloads in one pass. For longer downloads, the per-block paths are then connected by pointer doubling.
    """
    scratch = ScratchSpace(pages.sparkSession, "page-links")
    pages = scratch.save(pages.filter("page >= 0"))
    paths = _resolve_paths_within_blocks(pages, keys, pages_per_block)
    reachable_paths = paths.filter("entry = 0")
    if not pages.filter(f"page >= {pages_per_block:d}").isEmpty():
        paths = scratch.save(paths)
        reachable_paths = paths.join(
            _find_reachable_entries(paths, keys, scratch), [*keys, "entry"], "left_semi"
        )
    return pages.join(
        reachable_paths.selectExpr(*keys, "explode(visited) AS page"),
        [*keys, "page"],
        "left_semi",
    )


def _resolve_paths_within_blocks(
    pages: DataFrame, keys: Sequence[str], block_size: int
) -> DataFrame:
    """For each ``entry`` page of a block, return the pages ``visited`` from it and the last page's link ``target``."""
    links = pages.selectExpr(
        *keys,
        "page",
        f"page DIV {block_size:d} AS block",
        "if(next_page > page, bigint(next_page), NULL) AS target",
    )
    blocks = links.groupBy(*keys, "block").agg(
        F.expr("sort_array(collect_list(struct(page, target))) AS links")
    )
    entries = (
        links.filter(f"target DIV {block_size:d} > block")
        .selectExpr(*keys, f"target DIV {block_size:d} AS block", "target AS entry")
        .distinct()
    )
    blocks_with_entries = (
        blocks.filter("block = 0")
        .selectExpr("*", "0L AS entry")
        .unionByName(blocks.join(entries, [*keys, "block"]))
    )
    path_expr = """aggregate(
        links,
        named_struct('visited', cast(array() AS array<int>), 'target', entry),
        (leg, link) -> if(
            link.page = leg.target,
            named_struct('visited', array_append(leg.visited, link.page), 'target', link.target),
            leg))"""
    return blocks_with_entries.selectExpr(
        *keys, "entry", f"{path_expr} AS leg"
    ).selectExpr(*keys, "entry", "leg.*")


def _find_reachable_entries(
    paths: DataFrame, keys: Sequence[str], scratch: ScratchSpace
) -> DataFrame:
    """Return the entry pages reachable from page 0. Each iteration doubles the number of paths that a jump spans."""
    entry_keys = [*keys, "entry"]
    reachable = paths.filter("entry = 0").selectExpr(*entry_keys)
    jumps = paths.filter("target > entry").selectExpr(*entry_keys, "target")
    while not jumps.isEmpty():
        new_entries = reachable.join(jumps, entry_keys).selectExpr(
            *keys, "target AS entry"
        )
        reachable = scratch.save(
            reachable.unionByName(new_entries), replacing=reachable
        )
        first_hops = jumps.selectExpr(*keys, "entry AS origin", "target AS entry")
        doubled_jumps = lookup(first_hops, jumps, entry_keys).selectExpr(
            *keys, "origin AS entry", "target"
        )
        jumps = scratch.save(doubled_jumps, replacing=jumps)
    return reachable
