"""Synthetic retail dataset sampled from a small set of edge-case values to produce many ties, zeros and nulls."""

import json
import random
from datetime import timedelta

from adtally.sources import schemas
from tests.support import parse_utc_timestamp, write_table

NAMES = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "日本",
    "～",
    "😀",
    'x, "y"',
    "back\\slash",
    "two\nlines",
]
RUNS = ["19/03/2025 17:40", "2025-01-06", "2025-01-20", "2025-02-03T04:00:00"]
AMOUNTS = [
    "0",
    "0",
    "1",
    "1",
    "2",
    "10",
    "99",
    "100",
    "0.0001",
    "0.3333",
    "7.9999",
    "-1",
    "-2.5",
    "1234.5678",
]
PRICES = [amount for amount in AMOUNTS if not amount.startswith("-")]
# Deliberately malformed synthetic feed values and payloads.
FEED_VALUES = [
    "null",
    "true",
    "[4]",
    '"NaN"',
    '"12,50"',
    '""',
    "1e20",
    '" 41.7 "',
    '"1e3"',
    "6.99999",
    "-0.00005",
]
FEED_TEXTS = [
    None,
    "",
    "[]",
    "{}",
    "7",
    '{"budget": 1',
    '{"budget": 1} x',
    '{"Budget": "x"}',
]


def write_edge_case_dataset(output_dir, seed):
    """Write all tables, including duplicate rows and skewed keys (about a third of rows share one hot key)."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(max_key):
        return 1 if rng.random() < 1 / 3 else rng.randint(1, max_key)

    def random_timestamp():
        return parse_utc_timestamp("2025-01-31T12:00") + timedelta(
            hours=choice([0, 11, 12, 13]), days=7 * rng.randrange(20)
        )

    def inject_nulls(row, null_rate=0.07):
        return [None if rng.random() < null_rate else value for value in row]

    def random_amounts(count):
        return [choice(AMOUNTS) for _ in range(count)]

    def random_payload():
        if rng.random() < 0.15:
            return choice(FEED_TEXTS)
        names = rng.sample(schemas.ADSET_MEASURES, rng.randint(6, 8))
        json_fields = [
            f"{json.dumps(name)}: {choice(FEED_VALUES if rng.random() < 0.08 else AMOUNTS)}"
            for name in names
        ]
        return "{" + ", ".join(json_fields) + "}"

    def random_dimensions():
        return [
            choice(RUNS),
            skewed_key(10),
            choice(NAMES),
            skewed_key(24),
            f"S{skewed_key(24)}",
        ]

    def random_ad():
        return inject_nulls(
            [
                skewed_key(60),
                choice(RUNS),
                skewed_key(10),
                choice(NAMES),
                *random_amounts(5),
                skewed_key(3),
                f"S{skewed_key(24)}",
                *random_amounts(1),
            ]
        )

    def generate_batches(make_values):
        batch_headers = [
            (batch_id * 3, random_timestamp())
            for batch_id in rng.sample(range(-5, 75), 80)
        ]
        return [
            [batch_id, line_no, *inject_nulls(make_values(), 0.02), submitted_at]
            for batch_id, submitted_at in batch_headers
            for line_no in range(skewed_key(4))
        ]

    def write_rows(spec, rows, add_duplicates=True):
        duplicates = (
            [*rng.sample(rows, len(rows) // 10), *[rows[0]] * 10]
            if add_duplicates
            else []
        )
        write_table(output_dir, spec, " ".join(spec.columns), *rows, *duplicates)

    def random_product_change():
        return [
            choice("SSSs") + str(skewed_key(30)),
            choice(NAMES[:2]),
            choice(["1", "1", "2", choice(AMOUNTS)]),
            choice(PRICES[:3]),
        ]

    products = [
        [n, f"S{n}", choice(NAMES), choice(PRICES), choice(PRICES), random_timestamp()]
        for n in range(1, 21)
    ]
    write_rows(
        schemas.CAMPAIGNS,
        [[n, NAMES[n], choice(AMOUNTS), random_timestamp()] for n in range(1, 9)],
        add_duplicates=False,
    )
    write_rows(schemas.PRODUCTS, products, add_duplicates=False)
    write_rows(schemas.AD_FACTS, [random_ad() for _ in range(500)])
    write_rows(
        schemas.ADSET_FACTS,
        [
            [*random_dimensions(), *random_amounts(8), random_timestamp()]
            for _ in range(300)
        ],
    )
    sales = [
        [
            skewed_key(99),
            skewed_key(24),
            rng.randint(-2, 4),
            choice(PRICES),
            random_timestamp(),
            random_timestamp(),
        ]
        for _ in range(400)
    ]
    write_rows(schemas.SALES, [inject_nulls(sale) for sale in sales])
    write_rows(
        schemas.ADSETS,
        [
            inject_nulls(
                [
                    skewed_key(30),
                    skewed_key(10),
                    choice(NAMES),
                    "active",
                    random_timestamp(),
                ]
            )
            for _ in range(40)
        ],
    )
    write_rows(
        schemas.ADSET_PRODUCTS,
        [inject_nulls([skewed_key(40), skewed_key(40)]) for _ in range(50)],
    )
    write_rows(
        schemas.SUPPLIERS,
        [
            inject_nulls(
                [
                    skewed_key(9),
                    choice(NAMES),
                    choice(NAMES),
                    skewed_key(9),
                    random_timestamp(),
                ]
            )
            for _ in range(12)
        ],
    )
    write_rows(
        schemas.CAMPAIGN_BATCHES,
        generate_batches(lambda: [choice(NAMES), choice(AMOUNTS)]),
        add_duplicates=False,
    )
    write_rows(
        schemas.PRODUCT_BATCHES,
        generate_batches(random_product_change),
        add_duplicates=False,
    )
    write_rows(
        schemas.ADSET_FEED,
        [
            [
                n,
                *inject_nulls(random_dimensions(), 0.02),
                random_payload(),
                random_timestamp(),
            ]
            for n in range(200)
        ],
    )
    requests = [
        [
            n,
            *inject_nulls([rng.randint(6, 10), rng.randint(17, 24)], 0.4),
            random_timestamp(),
        ]
        for n in range(8)
    ]
    write_rows(schemas.DELETE_REQUESTS, requests, add_duplicates=False)
    proposals = [
        [n, *inject_nulls([skewed_key(70), choice(AMOUNTS)]), random_timestamp()]
        for n in range(150)
    ]
    write_rows(schemas.PROPOSED_BUDGETS, proposals, add_duplicates=False)
    return str(output_dir)
