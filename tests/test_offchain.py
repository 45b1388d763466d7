"""Tests for off-chain job arguments, side outputs and malformed responses. All response bodies are synthetic."""

import csv
import json
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from ledgerloom.offchain import jobs, macro, markets, quality, runs, saved, yields
from ledgerloom.offchain.csv_export import export_csv
from ledgerloom.offchain.typed_tables import read_typed_table
from ledgerloom.sources.responses import get_successful_responses
from ledgerloom.sources.schemas import RESPONSE_SCHEMAS
from ledgerloom.sources.tables import read_table
from ledgerloom.storage.versions import get_current_version_path, read_published
from tests.support import (
    as_tuples,
    assert_rows_approx_equal,
    at,
    expected_rows,
    make_df,
    land,
    response,
    table,
)


def result(endpoint: str, subject: str, *rows: object, **columns: object) -> dict:
    return response(endpoint, subject, {"result": {"rows": rows}}, **columns)


def test_truncated_body_or_trailing_content_is_malformed(spark):
    body = (
        '{"data":[{"pool":"a]}","apy":1.5},{"nested":{"list":[1,{}]}}],"status":"ok"}'
    )
    malformed_bodies = [body[:length] for length in range(len(body))] + [
        body + suffix for suffix in ("x", "}", "]}", ",1", body)
    ]
    injection_suffixes = (
        '],"x":[1',
        '],"complete":true} <html>',
        '],"x":[]}} <html>',
        '],"x":[]},"y":{"z":[1',
        '],"content":[{}',
    )
    malformed_bodies += [body + suffix for suffix in injection_suffixes]
    responses = table(
        spark,
        "yield_responses",
        [response("pools", "all", text) for text in [*malformed_bodies, f" {body}\n"]],
    )
    assert_rows_approx_equal(
        get_successful_responses(responses, "pools", yields.LISTING_SCHEMA).select(
            "body"
        ),
        [(f" {body}\n",)],
    )
    assert_rows_approx_equal(
        quality.validate_responses(responses).select("reason"),
        [("malformed",)] * len(malformed_bodies) + [(None,)],
    )


def test_type_mismatch_nulls_only_affected_field(spark):
    listing = response(
        "pools",
        "all",
        {"data": [{"pool": "a", "apy": "high"}, 7, {"pool": "b", "apy": 2}]},
    )
    snapshot = yields.pool_snapshot(table(spark, "yield_responses", [listing]))
    assert_rows_approx_equal(
        snapshot.select("position", "pool", "apy"),
        [(0, "a", None), (1, None, None), (2, "b", 2.0)],
    )


def test_yield_history_filters_by_pool(spark):
    responses = table(
        spark,
        "yield_responses",
        [response("chart", pool, {"data": [{}]}) for pool in ("ab", "b", "B")],
    )
    for pools, expected in [
        (["b", "b", "x"], ["b"]),
        ("ab", ["ab"]),
        ([], []),
        (make_df(spark, "pool string", [("B",)] * 2), ["B"]),
    ]:
        assert [
            row.pool for row in yields.pool_yield_history(responses, pools).collect()
        ] == expected


def test_market_filters_preserve_row_numbers(spark):
    pages = [
        response("markets", "all", [{"id": "a"}, {"id": "b"}], call_id=1, page=1),
        response(
            "markets",
            "all",
            [{"id": "b"}],
            call_id=2,
            page=1,
            request={"category": "defi"},
        ),
    ]
    responses = table(spark, "market_responses", pages)
    assert_rows_approx_equal(
        markets.coin_markets(responses, ids=["b"]).select("call_id", "row_no"),
        [(1, 2), (2, 1)],
    )
    assert_rows_approx_equal(
        markets.coin_markets(responses, category="defi").select("call_id", "scope"),
        [(2, "category")],
    )


def test_paged_results_accept_custom_row_schema(spark):
    page = result(
        "run",
        "r",
        {"block time": "2024-01-01T01:00:00+01:00", "a.b": [1, 2], "fee": 0.1},
        page=1,
    )
    result_df = runs.paged_result_rows(
        table(spark, "query_responses", [page]),
        "`block time` timestamp, `a.b` array<int>, fee decimal(9, 2)",
    )
    assert result_df.columns == ["run_id", "row_no", "block time", "a.b", "fee"]
    assert as_tuples(result_df) == [("r", 1, at(), [1, 2], Decimal("0.10"))]


def test_macro_series_accepts_custom_field_names(spark):
    body = {
        "data points": [
            {"period.end": "2024-01-31", "level": "5.25", "note": "final"},
            {"level": 3},
        ]
    }
    responses = table(spark, "macro_responses", [response("observations", "X", body)])
    typed_df = macro.macro_series_typed(
        responses, "data points", "period.end", "level", ["note"]
    )
    assert_rows_approx_equal(
        typed_df,
        [("X", 0, date(2024, 1, 31), 5.25, "final"), ("X", 1, None, 3.0, None)],
    )


def test_export_writes_standard_csv_and_replaces_previous_export(spark, tmp_path):
    def export_and_read(*responses):
        export_csv(
            saved.get_latest_results(table(spark, "query_responses", list(responses))),
            str(tmp_path),
        )
        exported = {}
        for file in Path(get_current_version_path(spark, str(tmp_path))).glob(
            "query_num=*/*.csv"
        ):
            with file.open(encoding="utf-8", newline="") as csv_file:
                exported[file.parent.name] = list(csv.reader(csv_file))
        return exported

    rows = [{"z": ' "É",\r\n\\ ', "a": 1.5}, {"A": [1, "x"], "z": None, "a": True}]
    assert export_and_read(result("saved", "1", *rows), result("saved", "2", {})) == {
        "query_num=1": [
            ["z", "a", "A"],
            [' "É",\r\n\\ ', "1.5", ""],
            ["", "true", '[1,"x"]'],
        ]
    }
    assert export_and_read(result("saved", "3", {"only": None}, {})) == {
        "query_num=3": [["only"], [""], [""]]
    }


def test_writes_one_typed_table_per_result(spark, tmp_path):
    first_row = {
        "Users": 1,
        "users": 10**30,
        "Volume USD": 2,
        "day": "2024-01-01",
        "at": "2024-01-01",
        "ok": True,
        "": None,
        "rank": 1,
    }
    second_row = {
        "users": 5,
        "Volume USD": 0.5,
        "at": "2024-01-01T02:00:00+01:00",
        "rank": "n/a",
        "gebühr": "007",
    }
    land(
        tmp_path,
        "query_responses",
        [
            result("saved", "a/1", first_row, second_row, {}),
            result("run", "2", {"x": [1]}, page=1),
        ],
    )
    tables_dir = str(tmp_path / "tables")
    jobs.result_typed_tables(spark, str(tmp_path), tables_dir)

    typed_df = read_typed_table(spark, tables_dir, "saved-a/1")
    assert dict(typed_df.dtypes) == {
        "_row_no": "bigint",
        "users": "bigint",
        "users__2": "decimal(38,0)",
        "volume_usd": "double",
        "day": "date",
        "at": "timestamp",
        "ok": "boolean",
        "unnamed": "string",
        "rank": "variant",
        "gebühr": "string",
    }
    assert as_tuples(
        typed_df.withColumn("rank", F.to_json("rank")).orderBy("_row_no")
    ) == [
        (1, 1, 10**30, 2.0, date(2024, 1, 1), at(), True, None, "1", None),
        (2, None, 5, 0.5, None, at("01:00"), None, None, '"n/a"', "007"),
        (3, *[None] * 9),
    ]
    assert read_typed_table(spark, tables_dir, "run-2").columns == ["_row_no", "x"]
    with pytest.raises(KeyError):
        read_typed_table(spark, tables_dir, "3")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_typed_tables_preserve_all_non_null_values(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    non_null_counts = Counter()
    for query_num, _, key, value_type, *_ in expected_rows(
        "latest_saved_result", data_dir
    ):
        non_null_counts[f"saved-{query_num}", key] += value_type != "null"
    catalog = jobs.result_typed_tables(spark, data_dir, str(tmp_path)).filter(
        "startswith(result_id, 'saved-')"
    )
    lines = [
        line
        for file in tmp_path.glob("*/tables/*=saved-*/part-*")
        for line in file.read_bytes().splitlines()
    ]
    written_count = sum(
        value is not None for line in lines for value in json.loads(line).values()
    )
    assert written_count - len(lines) == non_null_counts.total()
    assert_rows_approx_equal(
        catalog.select("result_id", "source_key", "filled_rows"),
        [(*column_key, count) for column_key, count in non_null_counts.items()],
    )


def test_union_of_quarantined_and_valid_responses_equals_input(
    spark, awkward_dir, tmp_path
):
    jobs.response_quarantine(spark, awkward_dir, str(tmp_path))
    quarantined_df = read_published(spark, str(tmp_path))
    for name in RESPONSE_SCHEMAS:
        responses = read_table(spark, awkward_dir, name)
        invalid_df = quarantined_df.filter(F.col("source_table") == name).select(
            "response_id", "body"
        )
        valid_df = quality.filter_valid_responses(responses).select(
            "response_id", "body"
        )
        assert_rows_approx_equal(
            valid_df.union(invalid_df),
            as_tuples(responses.select("response_id", "body")),
        )


def test_require_valid_responses_raises_on_invalid_response(spark):
    valid_response = response("pools", "all", {"data": []})
    assert (
        quality.require_valid_responses(
            table(spark, "yield_responses", [valid_response])
        ).count()
        == 1
    )
    with pytest.raises(quality.InvalidResponseError, match="http_error"):
        quality.require_valid_responses(
            table(
                spark,
                "yield_responses",
                [valid_response, valid_response | {"http_status": 429}],
            )
        )


def test_reliability_counts_retried_fetch_once(spark):
    valid_body = {"data": []}
    attempts = [
        response("vault", "v", valid_body, page=0),
        response("vault", "v", None, page=0, http_status=None),
        response(
            "vault", "v", valid_body, page=1, http_status=429, fetched_at=at("23:59:58")
        ),
        response("vault", "v", '{"data": [', page=1, fetched_at=at("00:00:02", day=2)),
        response(
            "vault", "v", valid_body, page=1, fetched_at=at("00:00:10.900", day=2)
        ),
        response("vault", "v", {"error": {"message": "gone"}}, page=2),
    ]
    reliability = quality.endpoint_reliability(
        {"yields": table(spark, "yield_responses", attempts)}
    )
    assert_rows_approx_equal(
        reliability, [("yields", "vault", date(2024, 1, 1), 6, 1, 1, 1, 1, 12)]
    )
