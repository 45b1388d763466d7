"""DDL schemas of the input tables. Timestamps are UTC instants, and addresses are lowercase."""


def _build_response_schema(request_fields: str) -> str:
    return f"""response_id bigint, call_id bigint, endpoint string, subject string, request struct<{request_fields}>,
        page int, fetched_at timestamp, http_status int, body string"""


CHAIN_SCHEMAS = {
    "token_transfers": """tx_hash string, event_index int, network string, block_number bigint,
        block_timestamp timestamp, contract_address string, symbol string, from_address string, to_address string,
        origin_from_address string, origin_to_address string, raw_amount string, amount double, amount_usd double,
        inserted_at timestamp""",
    "dex_swaps": """swap_id string, network string, tx_hash string, event_index int, block_number bigint,
        block_timestamp timestamp, pool_address string, origin_from_address string, token_in string,
        token_out string, amount_in double, amount_out double, inserted_at timestamp""",
    "prices_hourly": """token_address string, network string, price_hour timestamp, symbol string, price double,
        inserted_at timestamp""",
    "balance_deltas": """user_address string, network string, contract_address string, symbol string,
        block_number bigint, block_timestamp timestamp, decimals int, current_bal double, inserted_at timestamp""",
    "current_balances": """user_address string, network string, contract_address string, symbol string,
        current_bal double, decimals int, usd_value_now double, block_number bigint""",
}

RESPONSE_SCHEMAS = {
    "query_responses": _build_response_schema("page_size int"),
    "yield_responses": _build_response_schema(
        "network string, from_ts bigint, to_ts bigint, apy_interval string, granularity int"
    ),
    "market_responses": _build_response_schema(
        "platform string, quote_currency string, from_ts bigint, to_ts bigint, ids array<string>, category string"
    ),
    "macro_responses": _build_response_schema("start_date date, end_date date"),
}

SCHEMAS = {
    **CHAIN_SCHEMAS,
    **RESPONSE_SCHEMAS,
    "chain_map": "platform string, network string",
    "report_requests": """request_id bigint, report string, network string, address string,
        token_addresses array<string>, start_date string, freq string""",
    "ordered_swaps": f"{CHAIN_SCHEMAS['dex_swaps']}, tx_index int",
}
