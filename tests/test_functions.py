"""Tests for column expressions. The malformed values and CSV inputs are synthetic."""

import itertools
from decimal import Decimal

from pyspark.sql.functions import col

from tests.builders import MONEY, create_df
from tidebook.functions.amounts import exceeds_tolerance, safe_divide, row_sum
from tidebook.functions.cells import is_blank, parse_amount, parse_date
from tidebook.functions.csv_text import parse_csv
from tidebook.functions.names import (
    is_total,
    label,
    normalize_name,
    normalized_name,
    trim_name,
)
from tidebook.settings import Tolerance


def apply_to_texts(spark, function, texts):
    df = create_df(spark, "text string", *((text,) for text in texts))
    return dict(df.select("text", function(col("text"))).collect())


def test_parse_amount_rounds_to_cents_half_away_from_zero(spark):
    expected = {
        "-5": "-5",
        ".5": "0.5",
        "+7.": "7",
        "1e3": "1000",
        "1.25E-1": "0.13",
        " \t12\r\n\v\f": "12",
        "-0.005": "-0.01",
        "0.00499999999999999999999999999999999999999999": "0",
        "0" * 60 + "1": "1",
        "0e99": "0",
        "1e-999999999": "0",
        "1" + "0" * 50 + "e-50": "1",
        "9999999999999999999999.994": "9999999999999999999999.99",
    }
    assert apply_to_texts(spark, parse_amount, expected) == {
        k: Decimal(v) for k, v in expected.items()
    }


def test_parse_amount_returns_null_for_invalid_or_out_of_range_input(spark):
    texts = [
        None,
        "",
        " ",
        "NaN",
        "inf",
        "1,000",
        "1d",
        "0x1F",
        "1 2",
        ".",
        "e3",
        "1e",
        "+-1",
    ]
    texts += [
        "\N{ARABIC-INDIC DIGIT ONE}",
        "1\N{NO-BREAK SPACE}",
        "1\N{LINE SEPARATOR}",
        "\x011",
    ]
    texts += [
        "1e22",
        "9999999999999999999999.995",
        "1e2147483647",
        "1e99999999999",
        "9" * 5000,
    ]
    assert set(apply_to_texts(spark, parse_amount, texts).values()) == {None}


def test_parse_date_accepts_only_valid_iso_dates(spark):
    invalid = [
        None,
        "",
        "2025-02-29",
        "2025-13-01",
        "2025-1-1",
        "2025",
        "20250101",
        "0000-01-01",
    ]
    invalid += ["2025-01-01T00:00", "2025-01-01 x", "+2025-01-01"]
    parsed = apply_to_texts(
        spark, parse_date, [*invalid, "\v 2024-02-29\n", "0001-01-01"]
    )
    assert {str(day) for day in parsed.values() if day} == {"2024-02-29", "0001-01-01"}
    assert not any(parsed[text] for text in invalid)


def test_is_blank_matches_only_null_empty_or_ascii_whitespace(spark):
    expected = {
        None: True,
        "": True,
        " \t\n": True,
        "\N{NO-BREAK SPACE}": False,
        " x": False,
    }
    assert apply_to_texts(spark, is_blank, expected) == expected


def test_name_normalization_is_consistent_between_spark_and_python(spark):
    expected = {
        " As Of Date\t": "as_of_date",
        "Other  Assets": "other__assets",
        "M.B.S.": "m.b.s.",
        "\N{NO-BREAK SPACE}RÉSERVE Or\n": "réserve_or",
        "": "",
    }
    assert apply_to_texts(spark, normalize_name, expected) == expected
    assert {name: normalized_name(name) for name in expected} == expected
    assert apply_to_texts(spark, trim_name, expected) == {
        name: name.strip() for name in expected
    }


def test_is_total_ignores_case_but_not_whitespace(spark):
    expected = {
        "total": True,
        "ToTaL": True,
        " total": False,
        "totals": False,
        None: False,
    }
    assert apply_to_texts(spark, is_total, expected) == expected


def test_label_converts_names_to_title_case():
    assert [label(name) for name in ("notes_bonds", "MBS", "1-year")] == [
        "Notes Bonds",
        "Mbs",
        "1-Year",
    ]


def test_safe_divide_returns_positive_zero_for_zero_operand_or_null_divisor(spark):
    df = create_df(spark, f"a {MONEY}, b {MONEY}", (1, 0), (1, None), (0, -5), (-1, 4))
    ratios = [
        str(row[0]) for row in df.select(safe_divide(col("a"), col("b"))).collect()
    ]
    assert ratios == ["0.0", "0.0", "0.0", "-0.25"]


def test_tolerance_check_is_exact_for_large_sums_of_many_columns(spark):
    names = [f"c{index}" for index in range(100)]
    schema = ", ".join(f"{name} {MONEY}" for name in ("total", *names))
    total = Decimal("1000000000000000000001.00")
    rest = [10**19] * 99
    at_limit = total + Decimal("5000000000000001000.00") - sum(rest)
    over_limit = at_limit + Decimal("0.01")
    df = create_df(spark, schema, (total, at_limit, *rest), (total, over_limit, *rest))
    difference = row_sum(names) - col("total")
    result_df = df.select(
        exceeds_tolerance(difference, col("total")),
        exceeds_tolerance(
            difference, col("total"), Tolerance(absolute=0, relative=0.0051)
        ),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (False, False),
        (True, False),
    ]


def reference_parse_csv(text):
    """Parse CSV character by character, returning the header and records, or an error code."""
    text = text.removeprefix("\N{BYTE ORDER MARK}") + "\r\n"
    records, record, state, index = [], [""], "line_start", 0
    while index < len(text):
        pair = text[index : index + 2]
        token = pair if pair == ('""' if state == "quoted" else "\r\n") else pair[0]
        index += len(token)
        if state == "quoted":
            state = "plain" if token == '"' else state
            record[-1] += {'"': "", '""': '"'}.get(token, token)
        elif token in ("\n", "\r\n"):
            records += [record] * (state != "line_start")
            record, state = [""], "line_start"
        elif token == ",":
            record, state = [*record, ""], "field_start"
        elif token == '"' and state != "plain":
            state = "quoted"
        else:
            record[-1], state = record[-1] + token, "plain"
    if state == "quoted" or any(len(record) > len(records[0]) for record in records):
        return "malformed"
    return records or "empty"


def parse_csv_texts(spark, texts):
    df = create_df(spark, "text string", *((text,) for text in texts))
    parsed = df.select("text", parse_csv(col("text"))).toArrow().to_pylist()
    return {
        row["text"]: row["defect"] or [row["header"], *row["records"]] for row in parsed
    }


def test_parse_csv_matches_reference_parser_on_all_short_inputs(spark):
    texts = [
        "".join(p)
        for size in range(7)
        for p in itertools.product('a,"\r\n', repeat=size)
    ]
    texts += [
        "\N{BYTE ORDER MARK}" + prefix + text
        for text in texts
        for prefix in ("", "x,y\n")
    ]
    assert parse_csv_texts(spark, texts) == {
        text: reference_parse_csv(text) for text in texts
    }


def test_parse_csv_treats_null_as_empty(spark):
    assert parse_csv_texts(spark, [None]) == {None: "empty"}


def test_parse_csv_handles_large_fields_and_inputs_without_truncation(spark):
    field = 'say ""hi"",\r\n' * 50_000
    texts = [
        f'a\n"{field}"',
        "a,b\n" + '"1",2\n' * 50_000,
        f'a\n"{field}',
        "a" + ',"b"' * 50_000,
    ]
    parsed = parse_csv_texts(spark, texts)
    assert parsed[texts[0]] == [["a"], [field.replace('""', '"')]]
    assert parsed[texts[1]] == [["a", "b"], *[["1", "2"]] * 50_000]
    assert parsed[texts[2]] == "malformed"
    assert parsed[texts[3]] == [["a", *["b"] * 50_000]]
