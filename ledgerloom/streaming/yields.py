"""Streaming upserts of yield data points from overlapping history responses."""

from pyspark.sql import DataFrame

from ledgerloom.offchain.yields import explode_chart_points, parse_charts
from ledgerloom.sources.responses import FETCH_ORDER
from ledgerloom.storage.merge import KeyedTable, upsert
from ledgerloom.storage.tables import TableStore, partition_by_hash

# Each response contains a pool's full history, so the table is partitioned by pool rather than by time.
YIELD_POINTS = KeyedTable(
    "points",
    """pool string, observed_at timestamp, apy double, tvl_usd double,
        fetched_at timestamp, response_id bigint, position int""",
    partition_by_hash("pool"),
    key=("pool", "observed_at"),
    precedence="fetched_at DESC, response_id DESC, position DESC",
)


def build_yield_point_stream(responses: DataFrame) -> DataFrame:
    """Parse a stream of responses into yield points, dropping those without a valid timestamp."""
    return explode_chart_points(parse_charts(responses), *FETCH_ORDER).filter(
        "observed_at IS NOT NULL"
    )


def update_points(store: TableStore, points: DataFrame) -> None:
    """Upsert a micro-batch of yield points. Existing points missing from a later response are retained."""
    upsert(store, YIELD_POINTS, points)
