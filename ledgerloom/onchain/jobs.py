"""On-chain analytics jobs that read from a data directory, for all networks or a single ``network``.

Each job pushes its network and time range down to its reads, which enables partition pruning when reading from a store.
``token``, ``wallet``, ``pool`` and ``trader`` take one or more case-insensitive addresses and filter both reads and results.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.defaults import END, DEFAULT_START, YEAR_START, resolve_report_end
from ledgerloom.functions.periods import Frequency, Instant, Span
from ledgerloom.onchain import (
    activity,
    airdrops,
    flows,
    gains,
    holdings,
    overviews,
    pegs,
    pools,
    portfolios,
    prices,
    reconciliation,
    risk,
    sandwiches,
    trading,
)
from ledgerloom.onchain.scope import required_time_range
from ledgerloom.operators.filters import Addresses, filter_by_address
from ledgerloom.sources.subjects import (
    build_pool_filter,
    build_token_filter,
    build_trader_filter,
    build_wallet_filter,
)
from ledgerloom.sources.tables import read_table, read_tables


def token_dex_stats(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    freq: str = "h",
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute gap-filled buy and sell volume, order count and mean order size per traded token."""
    span = Span.between(start, resolve_report_end(end), freq)
    swaps = read_table(
        spark, data_dir, "dex_swaps", network, required_time_range(span, network, token)
    )
    return trading.token_dex_stats(swaps, span, network, token)


def active_addresses(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    freq: str = "h",
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute a gap-filled count of distinct active addresses per token."""
    span = Span.between(start, resolve_report_end(end), freq)
    transfers = read_table(
        spark,
        data_dir,
        "token_transfers",
        network,
        required_time_range(span, network, token),
    )
    return activity.active_addresses(transfers, span, network, token)


def transactions_over_time(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    freq: str = "h",
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute a gap-filled count of the transactions that transfer each token."""
    span = Span.between(start, resolve_report_end(end), freq)
    transfers = read_table(
        spark,
        data_dir,
        "token_transfers",
        network,
        required_time_range(span, network, token),
    )
    return activity.transactions_over_time(transfers, span, network, token)


def token_prices(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    frequencies: Iterable[str] = ("h", "d", "w", "m", "q", "y"),
    network: str | None = None,
    tokens: Addresses | None = None,
) -> DataFrame:
    """Compute the mean price per symbol, resampled to calendar periods from hourly to yearly."""
    frequencies = [frequency.value for frequency in Frequency.parse_all(frequencies)]
    hourly_prices = read_table(
        spark,
        data_dir,
        "prices_hourly",
        network,
        prices.period_aligned_range(start, frequencies),
    )
    return prices.token_prices(hourly_prices, start, frequencies, network, tokens)


def pool_tvl(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    freq: str = "h",
    network: str | None = None,
    pool: Addresses | None = None,
) -> DataFrame:
    """Compute balance and total value locked (TVL) over time for each liquidity pool's two largest holdings."""
    span = Span.between(start, resolve_report_end(end), freq)
    all_time_tables = read_tables(
        spark, data_dir, "dex_swaps", "current_balances", network=network
    )
    time_filtered_tables = read_tables(
        spark,
        data_dir,
        "balance_deltas",
        "prices_hourly",
        network=network,
        times=span.times(),
    )
    return pools.pool_tvl(*all_time_tables, *time_filtered_tables, span, network, pool)


def wallet_flows(
    spark: SparkSession,
    data_dir: str,
    freq: str = "h",
    network: str | None = None,
    wallet: Addresses | None = None,
    tokens: Addresses | None = None,
    strict_nulls: bool = False,
) -> DataFrame:
    """Return signed USD inflows and outflows per wallet, excluding transactions that contain a swap."""
    transfers, swaps = read_tables(
        spark, data_dir, "token_transfers", "dex_swaps", network=network
    )
    return flows.wallet_flows(
        transfers, swaps, freq, network, wallet, tokens, strict_nulls
    )


def pair_candles(
    spark: SparkSession,
    data_dir: str,
    freq: str = "h",
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute open, high, low, close and volume-weighted price per traded pair."""
    swaps = read_table(
        spark, data_dir, "dex_swaps", network, subject=build_token_filter(token)
    )
    return trading.pair_candles(swaps, freq)


def token_net_volume(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute daily trading volume per token, excluding pass-through volume from routed swaps."""
    token_filter = build_token_filter(token)
    swaps = read_table(spark, data_dir, "dex_swaps", network, subject=token_filter)
    return token_filter.without_counterparts(
        trading.token_net_volume(swaps), "token_address"
    )


def trader_markouts(
    spark: SparkSession,
    data_dir: str,
    hours_later: int = 24,
    network: str | None = None,
    trader: Addresses | None = None,
) -> DataFrame:
    """Compute each trader's gain or loss on their swaps, marked to market after a delay (24 hours by default)."""
    tables = read_tables(
        spark,
        data_dir,
        "dex_swaps",
        "prices_hourly",
        network=network,
        subject=build_trader_filter(trader),
    )
    return trading.trader_markouts(*tables, hours_later)


def trader_realized_gains(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    trader: Addresses | None = None,
) -> DataFrame:
    """Compute realized USD gain and remaining cost basis per trader and token, using FIFO matching."""
    swaps, hourly_prices = read_tables(
        spark, data_dir, "dex_swaps", "prices_hourly", network=network
    )
    return gains.realized_gains(
        filter_by_address(swaps, trader, "origin_from_address"), hourly_prices
    )


def sandwich_attacks(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    pool: Addresses | None = None,
) -> DataFrame:
    """Detect swaps sandwiched between another trader's buy and sell in the same block and pool."""
    swaps = read_table(spark, data_dir, "ordered_swaps", network)
    return sandwiches.sandwich_attacks(filter_by_address(swaps, pool, "pool_address"))


def active_addresses_rollup(
    spark: SparkSession,
    data_dir: str,
    frequencies: Iterable[str] = ("d", "w", "m", "q", "y"),
    network: str | None = None,
) -> DataFrame:
    """Compute exact active address counts per token and per network, from daily to yearly."""
    return activity.active_addresses_rollup(
        read_table(spark, data_dir, "token_transfers", network), frequencies
    )


def rolling_active_addresses(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Count daily, trailing seven-day, first-time and cumulative active addresses per token."""
    days = Span.between(start, resolve_report_end(end), "d")
    transfers = read_table(
        spark, data_dir, "token_transfers", network, subject=build_token_filter(token)
    )
    return activity.rolling_active_addresses(transfers, days)


def address_retention(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute weekly retention of each token's users, with cohorts defined by first active week."""
    transfers = read_table(
        spark, data_dir, "token_transfers", network, subject=build_token_filter(token)
    )
    return activity.address_retention(transfers)


def token_median_prices(
    spark: SparkSession,
    data_dir: str,
    freq: str = "d",
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute median, mean, low and high price per token contract and period (daily by default)."""
    hourly_prices = read_table(
        spark, data_dir, "prices_hourly", network, subject=build_token_filter(token)
    )
    return prices.token_median_prices(hourly_prices, freq)


def price_spikes(
    spark: SparkSession,
    data_dir: str,
    factor: float = prices.SPIKE_FACTOR,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Detect hourly prices that are outliers relative to their neighbors and would distort means and valuations."""
    hourly_prices = read_table(
        spark, data_dir, "prices_hourly", network, subject=build_token_filter(token)
    )
    return prices.price_spikes(hourly_prices, factor)


def prices_gap_filled(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Build a complete hourly price series per token, including the staleness of each forward-filled price."""
    hours = Span.between(start, resolve_report_end(end), "h")
    hourly_prices = read_table(
        spark, data_dir, "prices_hourly", network, subject=build_token_filter(token)
    )
    return prices.prices_gap_filled(hourly_prices, hours)


def transfer_usd_backfill(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Backfill missing USD values of transfers using the last known price."""
    tables = read_tables(
        spark,
        data_dir,
        "token_transfers",
        "prices_hourly",
        network=network,
        subject=build_token_filter(token),
    )
    return prices.transfer_usd_backfill(*tables)


def wallet_net_flows(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Compute daily deposits, withdrawals and cumulative net flow per wallet, in exact cents."""
    wallet_filter = build_wallet_filter(wallet)
    tables = read_tables(
        spark,
        data_dir,
        "token_transfers",
        "dex_swaps",
        network=network,
        subject=wallet_filter,
    )
    return wallet_filter.without_counterparts(flows.wallet_net_flows(*tables), "wallet")


def swap_exclusion_audit(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Count the transfers excluded from wallet flows per day, broken down by reason."""
    return flows.swap_exclusion_audit(
        *read_tables(spark, data_dir, "token_transfers", "dex_swaps", network=network)
    )


def top_holdings(
    spark: SparkSession,
    data_dir: str,
    k: int = 2,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Return the most valuable holdings per address, with their share of its portfolio."""
    balances = read_table(
        spark,
        data_dir,
        "current_balances",
        network,
        subject=build_wallet_filter(wallet),
    )
    return holdings.top_holdings(balances, k)


def balance_panel(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Compute the daily mean balance per holding, forward-filled over days without a change."""
    days = Span.between(start, resolve_report_end(end), "d")
    balance_deltas = read_table(
        spark, data_dir, "balance_deltas", network, subject=build_wallet_filter(wallet)
    )
    return holdings.balance_panel(balance_deltas, days)


def wallet_returns(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Compute each tracked holder's daily portfolio value and its growth net of deposits and withdrawals."""
    days = Span.between(start, resolve_report_end(end), "d")
    wallet_filter = build_wallet_filter(wallet)
    balance_deltas, swaps = read_tables(
        spark,
        data_dir,
        "balance_deltas",
        "dex_swaps",
        network=network,
        subject=wallet_filter,
    )
    hourly_prices = read_table(
        spark, data_dir, "prices_hourly", network, days.history()
    )
    transfers = read_table(
        spark, data_dir, "token_transfers", network, days.times(), wallet_filter
    )
    return holdings.wallet_returns(
        balance_deltas, hourly_prices, transfers, swaps, days
    )


def holder_concentration(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute ownership concentration metrics per token."""
    balances = read_table(
        spark, data_dir, "current_balances", network, subject=build_token_filter(token)
    )
    return holdings.holder_concentration(balances)


def balance_reconciliation(
    spark: SparkSession,
    data_dir: str,
    tolerance: float = reconciliation.TOLERANCE,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Count each holding's recorded balance changes that do not reconcile with its transfers."""
    table_names = ("balance_deltas", "token_transfers")
    tables = read_tables(
        spark,
        data_dir,
        *table_names,
        network=network,
        subject=build_wallet_filter(wallet)
    )
    return reconciliation.balance_reconciliation(*tables, tolerance)


def pool_tvl_opening_balances(
    spark: SparkSession,
    data_dir: str,
    start: Instant = YEAR_START,
    end: Instant | None = END,
    network: str | None = None,
    pool: Addresses | None = None,
) -> DataFrame:
    """Compute daily TVL per pool and contract, carrying forward balances from before the start date."""
    days = Span.between(start, resolve_report_end(end), "d")
    pool_filter = build_pool_filter(pool)
    all_time_tables = read_tables(
        spark,
        data_dir,
        "dex_swaps",
        "current_balances",
        network=network,
        subject=pool_filter,
    )
    balance_deltas = read_table(
        spark, data_dir, "balance_deltas", network, days.history(), pool_filter
    )
    hourly_prices = read_table(spark, data_dir, "prices_hourly", network, days.times())
    return pools.pool_tvl_opening_balances(
        *all_time_tables, balance_deltas, hourly_prices, days
    )


def pool_turnover(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    pool: Addresses | None = None,
) -> DataFrame:
    """Compute each pool's daily USD volume relative to its TVL."""
    table_names = ("dex_swaps", "balance_deltas", "prices_hourly")
    tables = read_tables(
        spark, data_dir, *table_names, network=network, subject=build_pool_filter(pool)
    )
    return pools.pool_turnover(*tables)


def network_tvl(
    spark: SparkSession,
    data_dir: str,
    start: Instant = DEFAULT_START,
    end: Instant | None = END,
    network: str | None = None,
) -> DataFrame:
    """Compute daily TVL across all pools of each network."""
    days = Span.between(start, resolve_report_end(end), "d")
    time_filtered_tables = read_tables(
        spark,
        data_dir,
        "balance_deltas",
        "prices_hourly",
        network=network,
        times=days.history(),
    )
    return pools.network_tvl(
        read_table(spark, data_dir, "dex_swaps", network), *time_filtered_tables, days
    )


def token_daily_summary(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Summarize trading volume, activity and price per token and day."""
    token_filter = build_token_filter(token)
    table_names = ("dex_swaps", "token_transfers", "prices_hourly")
    tables = read_tables(
        spark, data_dir, *table_names, network=network, subject=token_filter
    )
    return token_filter.without_counterparts(
        overviews.token_daily_summary(*tables), "token_address"
    )


def symbol_collisions(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Find contracts that share a symbol and are therefore merged in reports grouped by symbol."""
    tables = read_tables(
        spark, data_dir, "token_transfers", "prices_hourly", network=network
    )
    return overviews.symbol_collisions(*tables)


def token_supply_changes(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Compute daily mints, burns and cumulative net issuance per token."""
    return overviews.token_supply_changes(
        read_table(spark, data_dir, "token_transfers", network)
    )


def exact_token_volume(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute each token's daily transfer volume in its smallest unit, exact even for 256-bit amounts."""
    transfers = read_table(
        spark, data_dir, "token_transfers", network, subject=build_token_filter(token)
    )
    return overviews.exact_token_volume(transfers)


def token_volatility(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Compute annualized volatility, maximum drawdown and growth per token."""
    hourly_prices = read_table(
        spark, data_dir, "prices_hourly", network, subject=build_token_filter(token)
    )
    return risk.token_volatility(hourly_prices)


def pair_return_correlation(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Compute the return correlation between the two tokens of each traded pair."""
    return risk.pair_return_correlation(
        *read_tables(spark, data_dir, "dex_swaps", "prices_hourly", network=network)
    )


def impermanent_loss(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Compute the loss from providing liquidity to each traded pair, relative to holding its tokens."""
    return risk.impermanent_loss(
        *read_tables(spark, data_dir, "dex_swaps", "prices_hourly", network=network)
    )


def token_market_beta(
    spark: SparkSession, data_dir: str, network: str | None = None
) -> DataFrame:
    """Compute each token's beta relative to the overall market of its network."""
    return risk.token_market_beta(read_table(spark, data_dir, "prices_hourly", network))


def portfolio_value_at_risk(
    spark: SparkSession,
    data_dir: str,
    percent: int = portfolios.CONFIDENCE_PERCENT,
    network: str | None = None,
    wallet: Addresses | None = None,
) -> DataFrame:
    """Compute one-day value at risk and expected shortfall for each holder's portfolio by historical simulation."""
    table_names = ("current_balances", "prices_hourly")
    tables = read_tables(
        spark,
        data_dir,
        *table_names,
        network=network,
        subject=build_wallet_filter(wallet)
    )
    return portfolios.value_at_risk(*tables, percent)


def stablecoin_depegs(
    spark: SparkSession,
    data_dir: str,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Detect USD stablecoin depeg episodes, with the depth, recovery time and trading volume of each."""
    tables = read_tables(
        spark,
        data_dir,
        "prices_hourly",
        "dex_swaps",
        network=network,
        subject=build_token_filter(token),
    )
    return pegs.stablecoin_depegs(*tables)


def airdrop_outcomes(
    spark: SparkSession,
    data_dir: str,
    min_recipients: int = airdrops.MIN_RECIPIENTS,
    hours: int = airdrops.OBSERVATION_WINDOW_HOURS,
    network: str | None = None,
    token: Addresses | None = None,
) -> DataFrame:
    """Detect airdrops and report whether recipients sold, transferred or held the token (within a week by default)."""
    tables = read_tables(
        spark,
        data_dir,
        "token_transfers",
        "dex_swaps",
        network=network,
        subject=build_token_filter(token),
    )
    return airdrops.airdrop_outcomes(*tables, min_recipients, hours)
