"""Exact active address counts per token.

An address is active if it signed, or was called by, a transaction that transferred the token. The sender and
receiver of the token transfer itself are not considered.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.expressions import (
    FRAME_THROUGH_CURRENT_ROW,
    exprs,
    over_clause,
)
from ledgerloom.functions.periods import (
    Frequency,
    Span,
    day_number,
    day_number_to_date,
    period_start,
)
from ledgerloom.onchain.keys import CONTRACT_KEY
from ledgerloom.onchain.scope import filter_facts_to_span
from ledgerloom.operators.filters import Addresses, normalize_addresses
from ledgerloom.operators.series import fill_with_zeros

ACTIVITY_COUNTS = (
    "count(id) FILTER (WHERE NOT is_hash) AS active_addresses",
    "count(id) FILTER (WHERE is_hash) AS transactions",
)


def explode_participants(transfers: DataFrame) -> DataFrame:
    """Unpivot each transfer into two ``address`` rows: its signer (``is_sender`` is true) and its callee.

    Null addresses are kept so that every period with transfers still produces a row.
    """
    return transfers.selectExpr(
        "*",
        "stack(2, true, origin_from_address, false, origin_to_address) AS (is_sender, address)",
    )


def identifiers(transfers: DataFrame, *columns: str) -> DataFrame:
    """Unpivot each transfer's signer, callee and hash into ``id``, keeping ``columns``, to count them in one shuffle.

    After the IDs are deduplicated within a group, ``ACTIVITY_COUNTS`` gives its address and transaction counts.
    """
    ids_sql = "stack(3, origin_from_address, false, origin_to_address, false, tx_hash, true) AS (id, is_hash)"
    return transfers.selectExpr(ids_sql, *columns)


def _aggregate_and_fill_gaps(
    facts: DataFrame, span: Span, **measures: str
) -> DataFrame:
    aggregated = facts.groupBy(*CONTRACT_KEY, "period").agg(
        *exprs(*(f"{expr} AS {name}" for name, expr in measures.items()))
    )
    return (
        fill_with_zeros(aggregated, CONTRACT_KEY, span, list(measures))
        .withColumn("dt", span.frequency.start("period"))
        .selectExpr(*CONTRACT_KEY, "dt", *measures)
    )


def active_addresses(
    transfers: DataFrame,
    span: Span,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Count distinct active addresses per token and period, zero-filling periods with no activity."""
    facts = filter_facts_to_span(
        transfers, "contract_address", span, network, normalize_addresses(token)
    )
    return _aggregate_and_fill_gaps(
        explode_participants(facts), span, active_addresses="count(DISTINCT address)"
    )


def transactions_over_time(
    transfers: DataFrame,
    span: Span,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Count distinct transactions per token and period, zero-filling periods with no activity.

    ``distinct_side_counts`` is 1 if the period has as many distinct signers as callees, 2 if the two counts
    differ, and 0 if it has no activity.
    """
    return _aggregate_and_fill_gaps(
        filter_facts_to_span(
            transfers, "contract_address", span, network, normalize_addresses(token)
        ),
        span,
        distinct_side_counts="if(count(DISTINCT origin_from_address) = count(DISTINCT origin_to_address), 1L, 2L)",
        transactions="count(DISTINCT tx_hash)",
    )


def _collect_active_periods(transfers: DataFrame, frequency: Frequency) -> DataFrame:
    """Collect the sorted, distinct active ``periods`` per token and address.

    The array size is bounded by the number of calendar periods, not by the number of transfers.
    """
    return (
        explode_participants(
            transfers.withColumn("period", frequency.number("block_timestamp"))
        )
        .groupBy("address", *CONTRACT_KEY)
        .agg(F.expr("sort_array(collect_set(period)) AS periods"))
    )


def active_addresses_rollup(
    transfers: DataFrame, frequencies: Iterable[str]
) -> DataFrame:
    """Count active addresses, signers and callees per token and period at several frequencies, daily or coarser.

    Rows with a null ``contract_address`` are network-wide totals. The addresses are shuffled once, each with its
    set of active days, and every frequency is derived from that set.
    """
    freqs = Frequency.parse_all(frequencies)
    if Frequency.HOUR in freqs:
        raise ValueError("a rollup of days cannot answer for hours")

    def periods_sql(freq: Frequency, days_col: str) -> str:
        return f"array_distinct(transform({days_col}, day -> {freq.number_sql(Frequency.DAY.start_sql('day'))}))"

    stack_args = ", ".join(
        f"'{freq.value}', {periods_sql(freq, 'sent_on')}, {periods_sql(freq, 'called_on')}"
        for freq in freqs
    )
    rollup_levels = "explode(array(contract_address, NULL)) AS contract_address"
    return (
        explode_participants(transfers.withColumn("day", day_number("block_timestamp")))
        .selectExpr("network", "address", "is_sender", "day", rollup_levels)
        .groupBy("address", *CONTRACT_KEY)
        .agg(
            *exprs(
                "collect_set(day) FILTER (WHERE is_sender) AS sent_on",
                "collect_set(day) FILTER (WHERE NOT is_sender) AS called_on",
            )
        )
        .selectExpr(
            *CONTRACT_KEY,
            "address",
            f"stack({len(freqs)}, {stack_args}) AS (freq, sent, called)",
        )
        .selectExpr(
            "*",
            "stack(3, 'any', array_union(sent, called), 'sent', sent, 'called', called) AS (role, periods)",
        )
        .selectExpr(
            "freq", *CONTRACT_KEY, "address", "role", "explode(periods) AS period"
        )
        .groupBy("freq", *CONTRACT_KEY, "period")
        .agg(
            *exprs(
                "count(address) FILTER (WHERE role = 'any') AS active_addresses",
                "count(address) FILTER (WHERE role = 'sent') AS senders",
                "count(address) FILTER (WHERE role = 'called') AS receivers",
            )
        )
        .withColumn("dt", period_start("period", "freq"))
        .selectExpr(
            "freq", *CONTRACT_KEY, "dt", "active_addresses", "senders", "receivers"
        )
    )


def rolling_active_addresses(transfers: DataFrame, span: Span) -> DataFrame:
    """Count daily, trailing 7-day, new and cumulative active addresses per token.

    The sliding distinct count is computed as a running sum of deltas: an address adds 1 on each active day, and
    subtracts 1 seven days later or on its next active day, whichever comes first.
    """
    span.require(Frequency.DAY)
    active_days_sql = "transform(periods, (period, place) -> struct(period, place, get(periods, place + 1) AS next_period))"
    deltas_sql = """stack(2,
        period, 1, 1, int(place = 0),
        least(period + 7, next_period), 0, -1, 0) AS (changed, active, entered, is_new)"""
    measures = ["active", "entered", "is_new"]
    daily_deltas = (
        _collect_active_periods(transfers, Frequency.DAY)
        .selectExpr("*", f"inline({active_days_sql})")
        .selectExpr(*CONTRACT_KEY, "address", deltas_sql)
        .selectExpr("*", f"greatest(changed, {span.first - 1}) AS period")
        .groupBy(*CONTRACT_KEY, "period")
        .agg(
            *exprs(
                *(
                    f"sum(if(address IS NULL, 0, {measure})) AS {measure}"
                    for measure in measures
                )
            )
        )
    )
    extended_span = Span(Frequency.DAY, span.first - 1, span.last)
    cumulative_window = over_clause(CONTRACT_KEY, "period", FRAME_THROUGH_CURRENT_ROW)
    return (
        fill_with_zeros(daily_deltas, CONTRACT_KEY, extended_span, measures)
        .selectExpr(
            "*",
            f"sum(entered) {cumulative_window} AS active_7d",
            f"sum(is_new) {cumulative_window} AS total_addresses",
        )
        .filter(f"period >= {span.first}")
        .withColumn("day", day_number_to_date("period"))
        .selectExpr(
            *CONTRACT_KEY,
            "day",
            "active AS active_1d",
            "active_7d",
            "is_new AS new_addresses",
            "total_addresses",
        )
    )


def address_retention(transfers: DataFrame) -> DataFrame:
    """Compute weekly cohort retention per token, assigning each address to the week it first used the token."""
    return (
        _collect_active_periods(transfers, Frequency.WEEK)
        .filter("address IS NOT NULL")
        .selectExpr(*CONTRACT_KEY, "periods[0] AS cohort", "explode(periods) AS period")
        .groupBy(*CONTRACT_KEY, "cohort", "period")
        .agg(F.expr("count(*) AS active_addresses"))
        .selectExpr(
            "*",
            f"max(active_addresses) {over_clause([*CONTRACT_KEY, 'cohort'])} AS cohort_size",
        )
        .withColumn(
            "cohort_week",
            day_number_to_date(
                Frequency.DAY.number_sql(Frequency.WEEK.start_sql("cohort"))
            ),
        )
        .selectExpr(
            *CONTRACT_KEY,
            "cohort_week",
            "int(period - cohort) AS weeks_since",
            "active_addresses",
            "cohort_size",
            "active_addresses / cohort_size AS retention",
        )
    )
