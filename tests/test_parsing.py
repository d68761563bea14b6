"""Tests for parsing numbers, CSV lines and JSON items, using Python's parsers as a reference."""

import csv
import io
import itertools
import math
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from riskflow.errors import MissingInputError
from riskflow.functions import parsing
from riskflow.operators.cleaning import cast_columns
from riskflow.schema import APPLICATIONS
from riskflow.sources import production
from tests.odd_tables import NUMERIC_STRINGS, EDGE_CASE_STRINGS
from tests.support import configured, make_df, get_plan_text, collect_sorted_tuples


def as_double(text: str | None) -> float | None:
    if text is None or set(text) - set("0123456789+-.eE "):
        return None
    try:
        number = float(text)
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def as_int(text: str | None) -> int | None:
    number = as_double(text)
    is_int32 = number is not None and number.is_integer() and -(2**31) <= number < 2**31
    return int(number) if is_int32 else None


def test_numeric_cast_is_independent_of_other_columns(spark):
    raw_values = [
        *NUMERIC_STRINGS,
        None,
        *map("".join, itertools.product("1-+.e d", repeat=3)),
    ]
    pairs = list(enumerate(itertools.product(raw_values, ["1", "junk", "", None])))
    schema = "n int, a string, b string, c string, d string"
    df = make_df(spark, [(n, *pair, *pair) for n, pair in pairs], schema)
    result_df = cast_columns(df, {"a": "int", "b": "int", "c": "double", "d": "double"})
    assert collect_sorted_tuples(result_df) == [
        (n, *map(as_int, pair), *map(as_double, pair)) for n, pair in pairs
    ]


def test_casting_typed_columns_nulls_invalid_values_and_keeps_valid_ones(spark):
    rows = [
        (1, 3.0, math.nan, "NA", 2**40),
        (2, 3.5, -math.inf, " NA", -1),
        (3, None, -1.0, "", 0),
    ]
    df = make_df(
        spark, rows, "n int, whole double, real double, text string, wide long"
    )
    result_df = cast_columns(
        df, {"whole": "int", "real": "double", "text": "string", "wide": "int"}
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 3, None, None, None),
        (2, None, None, " NA", -1),
        (3, None, -1.0, None, 0),
    ]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_parse_csv_line_round_trips_csv_writer_output(spark, quoting):
    rng, cases = random.Random(0), []
    for _ in range(300):
        fields = rng.choices(
            [*EDGE_CASE_STRINGS, ",", '","', '""'], k=rng.randint(1, 6)
        )
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        cases.append((buffer.getvalue(), fields))
    lines_df = make_df(spark, cases, "line string, fields array<string>")
    assert collect_sorted_tuples(
        lines_df.select("line", parsing.parse_csv_line(F.col("line")))
    ) == sorted(cases)


def test_attributes_are_parsed_only_from_valid_json_objects(spark):
    # Synthetic examples of malformed or non-object JSON.
    invalid_payloads = [
        "{'income': 1}",
        '{"income": 1,}',
        '{"income": 1, "month": NaN}',
        '{"income": 1',
        "1",
    ]
    invalid_payloads += [
        '{"income": 1} x',
        '{"income": 1}]',
        '{"income": 1}, {}',
        '[{"income": 1}]',
        "",
    ]
    payloads = [
        '{"income": "1", "month": null, "x": {"source": "a"}}',
        '{"source": "null"}',
        *invalid_payloads,
    ]
    items_df = make_df(
        spark, enumerate(payloads), "application_id long, attributes string"
    )
    schema = APPLICATIONS.only(["income", "source", "month"])
    actual = collect_sorted_tuples(
        production.conform_items(items_df, schema, [production.HAS_COLUMN])
    )
    assert actual[0] == (0, [True, False, True], 1.0, None, None)
    assert actual[1] == (1, [False, True, False], None, None, None)
    assert [row[1:] for row in actual[2:]] == [([False] * 3, None, None, None)] * len(
        invalid_payloads
    )


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 5, UTC),
        datetime(2025, 3, 1, 23, tzinfo=UTC),
    ]
    df = make_df(spark, zip(timestamps), "at timestamp")
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        dates = collect_sorted_tuples(df.select(parsing.utc_date("at")))
    assert dates == [(date(1969, 12, 31),), (date(2025, 3, 1),)]


@pytest.fixture(scope="module")
def store_of_ten_files(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("store") / "all items")
    items_df = spark.range(0, 100, 1, 10).selectExpr(
        "id application_id", "string(id) attributes"
    )
    items_df.write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize(
    "cap, count", [(1, 1), (25, 25), (100, 100), (10**9, 100), (None, 100)]
)
def test_scan_respects_item_limit(store_of_ten_files, cap, count):
    scanned_df = production.scan_items(store_of_ten_files, cap)
    actual = collect_sorted_tuples(
        scanned_df, "item_no", "application_id", "attributes"
    )
    assert [row[0] for row in actual] == list(range(1, count + 1))
    assert len({key for _, key, text in actual if text == str(key)}) == count


def test_scan_prunes_unneeded_files(store_of_ten_files):
    assert "file_path" in get_plan_text(production.scan_items(store_of_ten_files, 5))


def test_scan_rejects_empty_store_and_non_positive_limit(store_of_ten_files):
    with pytest.raises(MissingInputError, match="empty"):
        production.scan_items(store_of_ten_files.filter("application_id < 0"), 5)
    with pytest.raises(ValueError, match="positive"):
        production.scan_items(store_of_ten_files, 0)
