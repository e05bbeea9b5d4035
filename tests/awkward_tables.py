"""Generate edge-case test data for the shop tables.

All names, addresses and corrupt lines are synthetic. The value pools are deliberately small, so
that ties, duplicates and matching keys are common.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

TEXT = pa.string()
WHOLE = pa.int64()
REAL = pa.float64()
_COMMON_FEED_COLUMNS = {"timestamp": TEXT, "nonsense_column": WHOLE, "drop_no": WHOLE}
_LINE_COLUMNS = {"file_name": TEXT, "line_no": WHOLE, "line": TEXT}
_USER_STRING_COLUMNS = [
    "Person_Name",
    "person_surname",
    "Personal_Address",
    "city",
    "Country",
]
COLUMNS = {
    "fake_orders": {
        "id": WHOLE,
        "productid": WHOLE,
        "price": REAL,
        "product_name": TEXT,
        **_COMMON_FEED_COLUMNS,
    },
    "fake_products": {
        "id": WHOLE,
        "product_name": TEXT,
        "price": REAL,
        "description": TEXT,
        "stock": WHOLE,
        "company_name": TEXT,
        **_COMMON_FEED_COLUMNS,
    },
    "fake_users": {
        "id": WHOLE,
        **dict.fromkeys([*_USER_STRING_COLUMNS, "personal_email"], TEXT),
        **_COMMON_FEED_COLUMNS,
    },
    "drop_log": {"drop_no": WHOLE, "landed_at": pa.timestamp("us", "UTC")},
    "order_csv_lines": _LINE_COLUMNS,
    "user_csv_lines": _LINE_COLUMNS,
    "product_json_lines": _LINE_COLUMNS,
    "events": {
        "event_id": WHOLE,
        "ts": pa.timestamp("us"),
        "user_id": WHOLE,
        "event_type": TEXT,
        "value": REAL,
        "props": TEXT,
    },
}

ONE_LINE_TEXTS = [
    *(
        "",
        " ",
        "NULL",
        "null",
        "a",
        "A",
        " a ",
        "#a",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "\\",
        '\\"',
    ),
    *("caf\u00e9", "cafe\u0301", "\uff5e", "\U0001f600", "a\tb", "a\u2028b", "x=1;y"),
]
TEXTS = [
    None,
    *ONE_LINE_TEXTS,
    "a\nb",
    "a\r\nb",
    "\r",
    "\n",
    "\ufeffa",
    '\0"',
    "word " * 5000,
]
IDS = [None, 0, -1, *range(2, 25), 2**31, 2**63 - 1, -(2**63), *[1] * 14]
DROPS = [-1, 1, 2, 5, 6, 7, 8, 9, 40]
PRICES = [
    *(None, 0.0, -0.0, -3.5, 9.99, 10.0, 0.1 + 0.2, 500.0, 500.01, 1e-7, 1e10, 1e300),
    *(float("nan"), float("inf"), float("-inf")),
]
COUNTS = [None, -1, 0, 7, 1000, 1001]
TIMESTAMPS = [
    *(
        "2025-01-31T23:59:59.999999Z",
        "2025-02-01T00:00:00Z",
        "2025-02-01T05:30:00.0+05:30",
    ),
    *(
        "2025-01-31T19:00:00.000001-05:00",
        "2025-03-09T02:30:00-00:00",
        "2025-03-09T07:00:00Z",
    ),
    *(
        "2024-02-29T12:00:00.5+14:00",
        "1969-12-31T23:59:59.25Z",
        "1500-03-01T00:00:00+01:00",
    ),
    *("2025-02-01T00:04:00Z", "2025-02-01T00:25:00Z", "9999-12-30T23:59:59.999999Z"),
]
INVALID_TIMESTAMPS = [
    *("", "n/a", "2025-02-30T00:00:00Z", "2025-02-01T00:00:00", "2025-02-01 00:00:00Z"),
    *("2025-02-01T24:00:00Z", "2025-02-01T00:00:60Z", "2025-02-01T00:00:00.1234567Z"),
    *(
        " 2025-02-01T00:00:00Z",
        "2025-02-01T00:00:00+0100",
        "2025-02-01T00:00:00.Z",
        "2025-02-01",
    ),
]
BAD_NUMBERS = [
    " 1",
    "+1",
    "1.",
    ".5",
    "1e3",
    "NaN",
    "0x1",
    "\u0663",
    str(2**63),
    "1.5",
    "-",
    "007",
]
EDGE_CASE_CSV_LINES = [
    *("", "   ", "\t", ",", ",,,,,", ",,,,,,,,"),
    *('1,2,3,"open,,', '1,2,3,a"b,,', '"a"b,c'),
]
EDGE_CASE_JSON_LINES = [
    *(
        "",
        "  ",
        "\t",
        "null",
        "5",
        '"a"',
        "[]",
        '[{"id":1}]',
        "{",
        '{"id":1',
        '{"id":1,}',
        "{}",
    ),
    *(
        '{"id":1} x',
        '{"id":1}{"id":2}',
        '{"id":1},{"id":2}',
        '{"id":1}]',
        ' {"id":1} ',
        "{'id':1}",
    ),
    *(
        '{"id":01}',
        '{"id":1.0}',
        '{"id":1e2}',
        '{"id":"1"}',
        '{"id":true}',
        '{"id":-0}',
    ),
    *(
        '{"id":9223372036854775808}',
        '{"id":-9223372036854775808}',
        '{"\\u0069d":3}',
        '{"ID":1}',
    ),
    *(
        '{"id":"x","id":2}',
        '{"id":2,"id":"x"}',
        '{"id":2,"id":null}',
        '{"x":{"id":1,"id":"a"}}',
    ),
    *(
        '{"price":NaN}',
        '{"price":"NaN"}',
        '{"price":7}',
        '{"price":1E-3}',
        '{"price":""}',
    ),
    *(
        '{"price":123456789012345678901234567890}',
        '{"product_name":5}',
        '{"product_name":["a"]}',
    ),
    *('{"product_name":"a\tb"}', '{"timestamp":1735689600}', '{"stock":{"left":3}}'),
    *(
        '{"stock":{"a":1,"a":2}}',
        '{"stock":[{"a":1,"a":2}],"id":4}',
        '{"id":1} // note',
    ),
]


def write_empty_tables(folder):
    for table in COLUMNS:
        _write_parquet(folder, table, [])


def write_awkward_tables(folder, seed=7):
    rng = random.Random(seed)
    timestamps = [None, *TIMESTAMPS * 3, *INVALID_TIMESTAMPS, "2025-02-01T00:00:00Z\n"]
    common_pools = [timestamps, COUNTS, DROPS]
    blank_texts = TEXTS[:3]
    user_ids = [*IDS, *range(100, 250)]
    emails = [None, "", *(f"box{i}@example.org" for i in range(500)), *TEXTS]
    emails += ["nobody@mail.invalid"] * 25 + [
        "Nobody@mail.invalid",
        " nobody@mail.invalid",
    ] * 5
    event_times = [
        None,
        *(datetime(2024, 3, 10, 2, 30) + timedelta(microseconds=n) for n in range(3)),
    ]
    pools_by_table = {
        "fake_orders": [[*IDS, *range(100, 200)], IDS, PRICES, TEXTS, *common_pools],
        "fake_products": [
            IDS,
            blank_texts,
            PRICES,
            TEXTS,
            COUNTS,
            TEXTS,
            *common_pools,
        ],
        "fake_users": [
            user_ids,
            TEXTS,
            TEXTS,
            TEXTS,
            blank_texts,
            blank_texts,
            emails,
            *common_pools,
        ],
        "events": [[1, 2], event_times, IDS, TEXTS[:8], PRICES, TEXTS],
    }
    for table, column_pools in pools_by_table.items():
        row_count = 200 if table == "fake_users" else 900
        rows = [[rng.choice(pool) for pool in column_pools] for _ in range(row_count)]
        near_duplicates = [
            _mutate_row(rng, row, column_pools)
            for row in rng.choices(rows, k=len(rows) // 2)
        ]
        _write_parquet(folder, table, rows + near_duplicates + rng.choices(rows, k=50))

    drop_log_rows = [
        (drop_no, datetime(2025, 3, 1, tzinfo=UTC) + timedelta(drop_no))
        for drop_no in DROPS[1:]
    ]
    _write_parquet(folder, "drop_log", drop_log_rows)
    _write_parquet(
        folder,
        "order_csv_lines",
        _generate_line_rows(rng, _generate_csv_files(rng, "fake_orders"), "csv"),
    )
    _write_parquet(
        folder,
        "user_csv_lines",
        _generate_line_rows(rng, _generate_csv_files(rng, "fake_users"), "csv"),
    )
    _write_parquet(
        folder,
        "product_json_lines",
        _generate_line_rows(rng, _generate_json_files(rng), "json"),
    )


def _mutate_row(rng, row, column_pools):
    index = rng.randrange(len(row))
    return [*row[:index], rng.choice(column_pools[index]), *row[index + 1 :]]


def _generate_csv_files(rng, feed):
    column_types = dict(list(COLUMNS[feed].items())[:-1])
    columns = list(column_types)

    def generate_field(name):
        if name == "timestamp":
            return rng.choice(TIMESTAMPS * 6 + INVALID_TIMESTAMPS)
        if column_types.get(name, TEXT) == TEXT:
            return rng.choice(ONE_LINE_TEXTS)
        numbers = ["" if number is None else str(number) for number in IDS * 3]
        return rng.choice(numbers + BAD_NUMBERS)

    def format_line(fields):
        def quote_field(text):
            needs_quotes = '"' in text or "," in text or rng.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(map(quote_field, fields))

    def generate_body(header):
        lines = (
            [format_line(map(generate_field, header)) for _ in range(80)]
            + EDGE_CASE_CSV_LINES
            + [format_line(header)]
        )
        return rng.sample(lines, len(lines))

    headers = [
        *(
            columns,
            columns,
            columns[::-1],
            columns[1:],
            columns[:-1],
            [*columns, "Id"],
            [*columns, ""],
        ),
        *([*columns, "Origin", "\u00c9tat", "ORIGIN"], [" id", *columns[1:]], ["id"]),
    ]
    return [
        *([format_line(header), *generate_body(header)] for header in headers),
        ["", "  ", ",".join(columns).upper(), *generate_body(columns)],
        generate_body(columns),
        [",".join(columns)],
        ["", " "],
    ]


def _generate_json_files(rng):
    column_pools = [
        IDS,
        TEXTS,
        PRICES[:-3],
        TEXTS,
        COUNTS,
        TEXTS,
        TIMESTAMPS * 5 + INVALID_TIMESTAMPS,
        COUNTS,
    ]

    def generate_line():
        fields = [
            (name, rng.choice(pool))
            for name, pool in zip(COLUMNS["fake_products"], column_pools)
        ]
        return json.dumps(dict(rng.sample(fields, 7)), ensure_ascii=rng.random() < 0.5)

    return [
        [generate_line() for _ in range(60)],
        [generate_line() for _ in range(9)],
        EDGE_CASE_JSON_LINES,
        [""],
    ]


def _generate_line_rows(rng, files, extension):
    """Return a row per line of the files, plus exact and near duplicates, with line number gaps."""
    first_file = files[0]
    near_duplicates = [
        first_file[::-1],
        [*first_file, ""],
        [*first_file[:-2], first_file[-1], first_file[-2]],
    ]
    rows = []
    for file_index, lines in enumerate(
        [*files, first_file, first_file, *near_duplicates]
    ):
        stem = f"{rng.choice(['drop', 'Drop', 'drop 100%', 'a+b', 'd\u00e9p\u00f4t'])}{file_index}"
        line_numbers = sorted(rng.sample(range(1, 200_000), len(lines)))
        rows += [
            (f"{stem}.{extension}", line_no, line)
            for line_no, line in zip(line_numbers, lines)
        ]
    return rng.sample(rows, len(rows))


def _write_parquet(folder, table, rows):
    records = [dict(zip(COLUMNS[table], row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, pa.schema(COLUMNS[table]))
    pq.write_table(arrow_table, folder / f"{table}.parquet")
