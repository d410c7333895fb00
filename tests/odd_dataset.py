"""A small edge-case dataset: nulls, duplicates, ties, zero divisors, special characters and malformed CSV lines.

All data, including the corrupted text, is synthetic.
"""

import csv
import io
import random

import pyarrow.parquet as pq

from rxtally import schema
from rxtally.sources.deliveries import HEADER
from tests.helpers import to_arrow_table, message, sale

DRUGS = {
    "a": "A",
    "A": "A",
    "b, 5 mg": "A",
    'c "forte"': "B",
    "d\\": "B",
    "µ": "Ç",
    "no price": "B",
    "x": "no units",
}
REGIONS = ["N", "N ", "S", "É", "\U0001f30d", "Ｗ", "", None]
REPS = ["r1", "R1", " r2", "o'r3", "r4, jr", "NA", "r" * 400, "e\u0301", "é", None]
UNITS = [
    0.0,
    -3.0,
    0.5,
    1.5,
    2.5,
    7.0,
    8.0,
    9.0,
    10.0,
    10.5,
    11.0,
    12.0,
    14.0,
    17.0,
    29.0,
    8000.0,
    None,
]
PRICES = [0.0, 0.125, 0.545, 1.005, 1.015, 2.0, 2.5, 5.0, 12345678.9, None]
AMOUNTS = [
    0.0,
    0.0,
    0.01,
    -10.0,
    10.0,
    10.0,
    19.99,
    20.0,
    84.95,
    100.0,
    1250000.5,
    None,
]
NUMBER_TEXTS = [
    *(
        "12",
        "12.0",
        "1.2e+01",
        " 12 ",
        "+12",
        "12.",
        ".5",
        "-0",
        "0",
        "9223372036854775808",
        "1e999",
    ),
    *(
        "12 packs",
        "12d",
        "1f",
        "0x1p3",
        "inf",
        "Infinity",
        "1,200.50",
        "1_0",
        "\t12",
        "१२",
        " ",
        ".",
        "e5",
        " NA",
    ),
    *("", "NA", "N/A", "NaN", "NULL", "null"),
]
DATE_TEXTS = [
    "2023-02-29",
    "2024-02-29",
    "2024-1-5",
    "05/01/2024",
    " 2024-01-05",
    "2024-01-05T00",
    "0000-01-01",
    "NA",
]
PERIOD_TEXTS = ["FY24", "", "12345", "-1", "1.0", " 1", "0013"]


def random_sale(rng):
    drug = rng.choice([*DRUGS, None])
    drug_class = rng.choice([DRUGS.get(drug)] * 8 + ["B", None])
    row = sale(
        rng.choice([f"S{rng.randrange(400)}"] * 12 + [None]),
        f"{rng.choice([2020, 2021, 2023, 2024])}-{rng.choice([1, 2, 4, 7, 11, 12]):02d}-{rng.choice([1, 2, 28]):02d}",
        drug_name=drug,
        drug_class=drug_class,
        region=rng.choice(REGIONS),
        channel=rng.choice(["Hospital", "Pharmacy", "PHARMACY", None]),
        rep_name=rng.choice(REPS),
        manager=rng.choice(["m1", "m1", "#m2", None]),
        units_sold=None if drug_class == "no units" else rng.choice(UNITS),
        unit_price=None if drug == "no price" else rng.choice(PRICES),
        revenue=rng.choice(AMOUNTS),
        target_revenue=rng.choice(AMOUNTS),
    )
    return row | rng.choice(
        [{}] * 20 + [{"month": 12}, {"quarter": "Q3"}, {"year": 2024}]
    )


def to_csv_line(fields, quoting=csv.QUOTE_MINIMAL):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


def _random_delivered_line(rng, row):
    overrides = rng.choice(
        [
            {},
            {},
            {"date": rng.choice(DATE_TEXTS)},
            {rng.choice(["year", "month"]): rng.choice(PERIOD_TEXTS)},
        ]
        + [{name: rng.choice(NUMBER_TEXTS)} for name in schema.MEASURE_COLUMNS]
    )
    fields = list((row | overrides).values())
    fields = rng.choice(
        [fields] * 20 + [fields[:-1], fields[:1], [*fields, ""], [*fields, "x", "y"]]
    )
    return rng.choice(
        [to_csv_line(fields)] * 20
        + [to_csv_line(fields, csv.QUOTE_ALL)] * 4
        + ["", " ", HEADER, "," * 14]
    )


def tables(seed=7):
    """Generate the dataset's rows, keyed by table name."""
    rng = random.Random(seed)
    sales = [random_sale(rng) for _ in range(300)]
    sales += (
        rng.choices(sales, k=40) + [sales[0]] * 150 + [sales[1] | {"revenue": 77.0}]
    )

    lines = [
        _random_delivered_line(rng, rng.choice([random_sale(rng), rng.choice(sales)]))
        for _ in range(500)
    ]
    lines += [
        to_csv_line(sale(text, region=text).values())
        for text in ("#1", " ", "\0", "\t", "\\N")
    ]
    lines += rng.choices(lines, k=50) + [
        ",x" * 30_000,
        to_csv_line(sale(drug_name=",x" * 30_000).values()),
    ]
    file_names = ["001", "b b+%41.csv", "é=[1].csv"]
    archive = [(name, HEADER) for name in [*file_names, "_only header.csv"]] + [
        (rng.choice(file_names), line) for line in lines
    ]
    archive.append(
        (
            "whole.csv",
            to_csv_line(
                sale("7", units_sold=3, unit_price=" -4 ", revenue=2**63).values()
            ),
        )
    )
    # Reports cannot sum amounts that overflow the money type, so a final delivery corrects those sales.
    overflow_ids = sorted(
        {line.partition(",")[0].strip('"') for line in lines if str(2**63) in line}
    )
    archive += [
        ("corrections.csv", to_csv_line(sale(sale_id).values()))
        for sale_id in overflow_ids
    ]

    feed = []
    for message_id in range(1, 200):
        sent_at = f"2026-01-0{rng.randint(1, 4)} {rng.choice(['00:00:00', '23:59:59'])}"
        envelope = message(
            message_id, sent_at, f"S{rng.randrange(340, 440)}", rng.random() < 0.2
        )
        feed.append(envelope | random_sale(rng) | {"sale_id": envelope["sale_id"]})
    feed += rng.choices(feed, k=40)
    rng.shuffle(feed)

    orders = [
        (
            order_id,
            row["date"],
            row["drug_name"],
            row["region"],
            row["rep_name"],
            row["units_sold"],
            row["unit_price"],
        )
        for order_id, row in zip(rng.sample(range(-50, 200_000), 200), sales)
    ]
    dates = sorted({row["date"] for row in sales})
    postings = [
        (rng.choice(REPS[:4]), rng.choice(REGIONS), *rng.choices(dates, k=2))
        for _ in range(80)
    ]
    postings += [(*posting[:3], None) for posting in postings[:8]] + postings[:20]
    return {
        "fact_sales": sales,
        "sales_csv_lines": [(line_id, *line) for line_id, line in enumerate(archive)],
        "sales_feed": feed,
        "base_volumes": orders,
        "products": [
            ("a", "A", 1, 2.5),
            ("b, 5 mg", "A", 0, 2),
            ('c "forte"', "B", 2, 5),
            ("µ", "Z", 1, 1),
        ],
        "territories": [
            ("N", "m1", 1.2),
            ("S", "#m2", 0.3),
            ("É", "m3", 1.1),
            ("unserved", "m4", 1.0),
        ],
        "roster": [
            ("r1", "N", 5),
            (" r2", "N", 9),
            ("o'r3", "N", -2),
            ("NA", "S", 4),
            ("é", "closed", 1),
        ],
        "season_factors": [
            (drug_class, month, 0.7 + month / 20)
            for drug_class in "AB"
            for month in range(1, 12)
        ],
        "growth_factors": [(2020, 1.0), (2021, 1.09), (2023, 1.28)],
        "rep_postings": [
            (posting_id, *posting) for posting_id, posting in enumerate(postings)
        ],
        "market_potential": [
            (i, rng.choice([*REGIONS, "unserved"]), rng.choice(AMOUNTS))
            for i in range(20)
        ],
    }


def write(output_dir, rows_by_table):
    """Write every table as Parquet and return the directory path. Tables missing from `rows_by_table` are empty."""
    for name, table_schema in schema.TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), table_schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)
