"""Generate a small dataset that covers every table with many edge cases.

All data is synthetic, including the corrupted cells and payloads.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tidebook.queries.dataset import AMOUNTS, COMPONENTS

MONEY = pa.decimal128(24, 2)
WEEK = timedelta(days=7)
HOT, HUGE, CONSTANT = 1, 2, 3

# Portfolio id -> (start date, interval in days, number of dates).
CALENDARS = {
    HOT: (date(2024, 6, 5), 7, 75),
    HUGE: (date(2025, 3, 5), 7, 40),
    CONSTANT: (date(2025, 5, 7), 7, 35),
    4: (date(2016, 1, 6), 7, 12),
    5: (date(2017, 4, 6), 7, 20),
    6: (date(2018, 1, 3), 91, 25),
    7: (date(2025, 12, 23), 7, 1),
    8: (date(2025, 10, 1), 1, 30),
    -9: (date(2025, 9, 2), 7, 10),
}
EDGE_CASE_CELLS = [
    *(
        None,
        "",
        " ",
        "\t",
        "NaN",
        "inf",
        "1,000",
        "1d",
        "1e40",
        "1e22",
        "0x1F",
        "--5",
        ".",
        "1e",
    ),
    *("\N{ARABIC-INDIC DIGIT ONE}", "1\N{NO-BREAK SPACE}", "5\N{LINE SEPARATOR}"),
    *(" 12 ", "-.5", "7.", "+1e3", "0.005", "-0.004", "-0.005"),
]
EDGE_CASE_DATES = [
    None,
    "",
    "2025-02-30",
    "2025-1-1",
    "20250101",
    "2025-01-01T00:00",
    " 2025-10-01\t",
]
EDGE_CASE_CATEGORIES = [
    *(
        None,
        "",
        " total",
        "TOTAL",
        "Total",
        "MBS",
        "null",
        "a,b",
        'say "x"',
        "back\\slash",
    ),
    *(
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "réserve",
        "re\N{COMBINING ACUTE ACCENT}serve",
    ),
    *("\N{FULLWIDTH TILDE}", "\N{BANKNOTE WITH DOLLAR SIGN}"),
]


def write_edge_case_dataset(folder: Path, seed: int = 7) -> None:
    """Write one Parquet file per table."""
    rng = random.Random(seed)
    id_fields = {"line_id": pa.int64(), "portfolio_id": pa.int64()}
    typed_fields = id_fields | {
        "loaded_at": pa.timestamp("us"),
        "as_of_date": pa.date32(),
    }
    raw_fields = id_fields | {"as_of_date": pa.string()}
    incoming = _generate_wide_rows(
        rng, CALENDARS | {20: (date(2025, 1, 1), 7, 9)}, presence=0.4
    )
    tables = {
        "holdings_wide": (
            _generate_wide_rows(rng, CALENDARS),
            typed_fields | dict.fromkeys(AMOUNTS, MONEY),
        ),
        "wide_incoming": (
            incoming + incoming[:9],
            typed_fields | dict.fromkeys(AMOUNTS[::-1], MONEY),
        ),
        "holdings_long": (
            _generate_long_rows(rng),
            typed_fields | {"category": pa.string(), "amount": MONEY},
        ),
        "wide_text": (
            _generate_raw_wide_rows(rng),
            raw_fields | dict.fromkeys(AMOUNTS, pa.string()),
        ),
        "long_text": (
            _generate_raw_long_rows(rng),
            raw_fields | dict.fromkeys(("category", "amount"), pa.string()),
        ),
    }
    for name, (rows, fields) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(fields)), folder / f"{name}.parquet"
        )
    for name, table in _generate_auxiliary_tables(rng).items():
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_amounts(rng, portfolio, step):
    if portfolio == CONSTANT:
        return dict.fromkeys(COMPONENTS, Decimal(5)) | {"total": Decimal(30)}
    base = 10**21 if portfolio == HUGE else 10**5 * abs(portfolio)
    drift = 40 * min(step, 20) - 25 * max(step - 45, 0)
    components = {
        name: base + drift + Decimal(rng.randrange(3000)) / 100 for name in COMPONENTS
    }
    return components | {"total": sum(components.values())}


def _corrupt_amounts(rng, amounts):
    boundary_base = dict.fromkeys(COMPONENTS, Decimal(0)) | {
        "total": Decimal(1_000_000)
    }
    return amounts | rng.choice(
        [
            {rng.choice(AMOUNTS): None},
            {"total": None},
            {"total": Decimal(0)},
            {"total": -amounts["total"]},
            {rng.choice(COMPONENTS): Decimal("-0.01")},
            boundary_base | {"mbs": Decimal("1006000.00")},
            boundary_base | {"mbs": Decimal("1006000.01")},
        ]
    )


def _add_load_metadata(rng, rows):
    """Assign random line ids and load times, so arrival order, load time and date are unrelated."""
    ids = rng.sample(range(-50, 10 * len(rows)), len(rows))
    for row, line_id in zip(rows, ids, strict=True):
        loaded_at = datetime(2024, 12, 30) + timedelta(hours=rng.randrange(99))
        row.update(line_id=line_id, loaded_at=loaded_at)
    return rows


def _generate_wide_rows(rng, calendars, presence=0.85):
    leap_days = [date(2019, 2, 27), date(2019, 2, 28), date(2024, 2, 29)]
    rows = [{"portfolio_id": 10, "as_of_date": None, **_generate_amounts(rng, 10, 0)}]
    for portfolio, (start_date, interval_days, count) in calendars.items():
        days = [
            start_date + timedelta(days=interval_days * step) for step in range(count)
        ]
        for step, day in enumerate(days + [None] + leap_days * (portfolio == 6)):
            if 0 < step < count and rng.random() > presence:
                continue
            versions = [_generate_amounts(rng, portfolio, step) for _ in range(2)]
            if portfolio not in (CONSTANT, HUGE) and rng.random() < 0.25:
                versions[0] = _corrupt_amounts(rng, versions[0])
            n_deliveries = (
                150 if (portfolio, step) == (HOT, 0) else rng.choice([1, 1, 2, 4])
            )
            for amounts in rng.choices(versions, k=n_deliveries):
                rows.append({"portfolio_id": portfolio, "as_of_date": day, **amounts})
    return _add_load_metadata(rng, rows)


def _generate_long_rows(rng):
    rows = [
        {
            "portfolio_id": wide_row["portfolio_id"],
            "as_of_date": wide_row["as_of_date"],
            "category": (
                rng.choice(EDGE_CASE_CATEGORIES) if rng.random() < 0.2 else name
            ),
            "amount": (
                -wide_row[name]
                if wide_row[name] and rng.random() < 0.05
                else wide_row[name]
            ),
        }
        for wide_row in _generate_wide_rows(rng, CALENDARS, presence=0.6)
        for name in AMOUNTS
        if rng.random() < 0.95
    ]
    return _add_load_metadata(rng, rows)


def _generate_raw_wide_rows(rng):
    """Generate many small portfolios so that each validation rule fails first for some of them."""
    rows = []
    for portfolio in range(1, 70):
        for step in range(150 if portfolio == HOT else rng.randrange(1, 5)):
            amounts = _generate_amounts(rng, portfolio, step)
            if rng.random() < 0.3:
                amounts = _corrupt_amounts(rng, amounts)
            day = date(2016, 1, 6) + 50 * WEEK * rng.randrange(9)
            row = {name: str(value) for name, value in amounts.items()} | {
                "as_of_date": str(day)
            }
            if rng.random() < (0.8 if portfolio == HOT else 0.1):
                row[rng.choice(AMOUNTS)] = rng.choice(EDGE_CASE_CELLS)
            if rng.random() < (0.3 if portfolio == HOT else 0.05):
                row["as_of_date"] = rng.choice(EDGE_CASE_DATES)
            rows.append(row | {"portfolio_id": portfolio})
    return _add_load_metadata(rng, rows)


def _generate_raw_long_rows(rng):
    rows = [
        {
            "portfolio_id": wide_row["portfolio_id"] + 9,
            "as_of_date": wide_row["as_of_date"],
            "category": (
                rng.choice(EDGE_CASE_CATEGORIES) if rng.random() < 0.3 else name
            ),
            "amount": "-3" if rng.random() < 0.05 else wide_row[name],
        }
        for wide_row in _generate_raw_wide_rows(rng)
        for name in AMOUNTS
    ]
    return _add_load_metadata(rng, rows)


def _generate_csv_text(rng, header, records):
    """Serialize records as CSV in a random dialect, occasionally corrupting the output."""
    quote_all = rng.random() < 0.2

    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = quote_all or any(char in text for char in ',"\r\n')
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    lines = [",".join(map(format_field, record)) for record in (header, *records)]
    corrupted_variants = [
        lines[:1],
        [*lines, lines[-1] + ",x"],
        [*lines, lines[-1].partition(",")[0]],
        [*lines, '"never closed""'],
        [*lines, 'in"side,"then"more'],
        [*lines, " ", '""'],
        ["", *lines, ""],
        [""],
    ]
    line_ending = rng.choice(["\n", "\r\n", "\n\n"])
    text = line_ending.join(
        rng.choice(corrupted_variants) if rng.random() < 0.25 else lines
    )
    return (
        rng.choice(["", "", "\N{BYTE ORDER MARK}"])
        + text
        + rng.choice([line_ending, ""])
    )


def _generate_payload(rng, portfolio, day):
    names = rng.sample(AMOUNTS, len(AMOUNTS)) + ["as_of_date"] * (rng.random() < 0.8)
    if rng.random() < 0.2:
        extras = ["total", "as_of_date", "", "Accr. Interest", "RÉSERVE  Or", 'a,"b"\n']
        names = rng.choice([names[1:], [*names, rng.choice(extras)], [*names, *extras]])
    header_formatters = [
        str,
        str.upper,
        lambda name: f" {name.replace('_', ' ').title()}\t",
    ]
    records = []
    for _ in range(rng.choice([1, 1, 2])):
        as_of_date = rng.choice(
            [day, day, day, day - WEEK, day + timedelta(1), rng.choice(EDGE_CASE_DATES)]
        )
        cells = _generate_amounts(rng, portfolio, 0) | {"as_of_date": as_of_date}
        if rng.random() < 0.3:
            cells[rng.choice(AMOUNTS)] = rng.choice(EDGE_CASE_CELLS)
        records.append([cells.get(name, "x") for name in names])
    return _generate_csv_text(
        rng, [rng.choice(header_formatters)(name) for name in names], records
    )


def _generate_responses(rng):
    rows = []
    for portfolio in (HOT, HUGE, CONSTANT, 7, 8, -9, 11):
        days = [date(2024, 11, 6) + WEEK * step for step in range(63)] + [
            date(2025, 12, 30)
        ]
        for day in days if portfolio == HOT else rng.sample(days, 30):
            failure_rate = rng.choice([0.2, 0.8])
            for _ in range(
                rng.choice([1, 2, 3, 11] if portfolio == HOT else [1, 2, 4])
            ):
                status = rng.choice(
                    [None, 400, 503] if rng.random() < failure_rate else [200, 399]
                )
                body = (
                    None
                    if rng.random() < 0.05
                    else _generate_payload(rng, portfolio, day)
                )
                received_at = datetime(2026, 1, 1, 23, 59) + timedelta(
                    minutes=rng.randrange(9999)
                )
                rows.append((portfolio, day, received_at, status, body))
    ids = rng.sample(range(10 * len(rows)), len(rows))
    responses = [
        (response_id, *row) for response_id, row in zip(ids, rows, strict=True)
    ]
    return responses + rng.sample(responses, 40) + responses[:1] * 200


def _generate_file_rows(rng):
    rows = [(0, 1, "wide", None)]
    for file_id in range(1, 90):
        layout = rng.choice(["wide", "long", "Long"])
        names = ["category", "amount"] if layout == "long" else ["total"]
        names.append("as_of_date")
        names += rng.sample(["mbs", "a,b", "", "TOTAL", "amount"], rng.randrange(3))
        rng.shuffle(names)
        if rng.random() < 0.2:
            names[0] = rng.choice([names[0].title(), names[0] + " ", names[-1]])
        pools = {
            "as_of_date": EDGE_CASE_DATES + ["2025-01-01"] * 5,
            "category": EDGE_CASE_CATEGORIES,
        }
        records = [
            [rng.choice(pools.get(name, EDGE_CASE_CELLS)) for name in names]
            for _ in range(3)
        ]
        rows.append(
            (file_id, file_id // 3, layout, _generate_csv_text(rng, names, records))
        )
    return rows


def _generate_auxiliary_tables(rng):
    portfolios = [
        (HOT, "Alpha", date(2024, 6, 1), None, 2, date(2025, 1, 1), 13, 1),
        (HUGE, "Alpha", date(2025, 3, 5), date(2025, 12, 17), None, None, 1, 1000),
        (
            CONSTANT,
            None,
            date(2025, 5, 7),
            date(2026, 3, 4),
            7,
            date(2030, 1, 1),
            1000,
            1001,
        ),
        (4, "Beta", date(2016, 1, 6), date(2015, 1, 1), -1, date(2016, 2, 3), 1001, 0),
        (5, "Gamma", date(2017, 4, 6), date(2017, 9, 1), 3, date(2000, 1, 1), 0, -1),
        (6, "Delta", date(2018, 1, 1), None, 6, None, 3, 5),
        (7, "Epsilon", date(2025, 12, 31), None, 0, None, None, None),
        (-9, "Zeta", date(2025, 1, 2), date(2025, 1, 7), 1, None, 2, None),
        (11, "Eta", date(2026, 2, 1), None, 2, None, None, None),
    ]
    base_dates = [
        "2017-06-01",
        "2024-02-29",
        "2019-02-28",
        "2019-02-27",
        "2024-06-05",
        "2024-09-04",
    ]
    markers = [*base_dates, "2025-10-01", "2025-12-23", "1900-01-01", *EDGE_CASE_DATES]
    prices = [None, float("nan"), float("inf"), 1e22, 0.125, -0.125, 1234.56, 99999.99]
    priorities = [
        "1-URGENT",
        "2-HIGH",
        "3-MEDIUM",
        "4-NOT SPECIFIED",
        "5-LOW",
        "5-low",
        None,
    ]
    timestamps = [
        None,
        *(datetime(1998, 1, 1) + timedelta(hours=23 * step) for step in range(90)),
    ]
    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    date_type = pa.date32()
    timestamp_type = pa.timestamp("us")
    return {
        "portfolios": _table(
            portfolios,
            portfolio_id=long_type,
            portfolio_name=string_type,
            start_date=date_type,
            end_date=date_type,
            report_weekday=int_type,
            anchor_date=date_type,
            roll_weeks=int_type,
            zoom_years=int_type,
        ),
        "fetch_responses": _table(
            _generate_responses(rng),
            response_id=long_type,
            portfolio_id=long_type,
            requested_date=date_type,
            received_at=timestamp_type,
            http_status=int_type,
            body=string_type,
        ),
        "csv_files": _table(
            _generate_file_rows(rng),
            file_id=long_type,
            portfolio_id=long_type,
            layout=string_type,
            content=string_type,
        ),
        "market_holidays": _table(
            [(date(2025, 1, 1) + WEEK * rng.randrange(50), None) for _ in range(40)],
            holiday_date=date_type,
            holiday_name=string_type,
        ),
        "chart_markers": _table(
            [
                (i, marker, None if i == 1 else "Mark")
                for i, marker in enumerate(markers)
            ],
            marker_id=long_type,
            marker_date=string_type,
            label=string_type,
        ),
        "orders": _table(
            [
                (i, *map(rng.choice, (prices, timestamps, priorities)))
                for i in range(120)
            ],
            o_orderkey=long_type,
            o_totalprice=pa.float64(),
            o_orderdate=timestamp_type,
            o_orderpriority=string_type,
        ),
    }


def _table(rows, **fields):
    return pa.table(
        [list(values) for values in zip(*rows, strict=True)], pa.schema(fields)
    )
