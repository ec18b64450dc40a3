"""Generate random input tables with far more data quality issues than production data.

All values, including the malformed text, are synthetic. They are drawn from small pools to
produce duplicate keys on both sides of each join, colliding string variants and timestamp ties.
"""

import random
from datetime import date, datetime, timedelta

EDGE_CASE_STRINGS = [
    "",
    " ",
    'a,"b"',
    '"',
    '""',
    "two\nlines",
    "return\r\nand feed",
    "bare\rreturn",
    "back\\slash\\",
    '\\"',
    "tab\t",
    "#hash",
    "\ufeffmark",
    "nul\x00inside",
    "null",
    "café 🚚",
]

_SATURDAYS = [
    date(2017, 9, 30),
    date(2017, 10, 28),
    date(2017, 11, 4),
    date(2017, 11, 11),
]
_DAYS = [*_SATURDAYS, date(2017, 10, 29), date(2017, 11, 1), date(2017, 11, 5)]
_EXTREME_DATES = [
    date(1, 1, 20),
    date(1582, 10, 9),
    date(1969, 12, 31),
    date(9999, 12, 25),
]

# Load cutoffs, submission and invoice run times, and an ambiguous local time at the end of
# daylight saving time.
_BOUNDARY_TIMESTAMPS = [
    datetime(2017, 10, 1),
    datetime(2017, 10, 2),
    datetime(2017, 10, 23),
    datetime(2017, 10, 30),
    datetime(2017, 10, 30, 12),
    datetime(2017, 11, 1),
    datetime(2017, 11, 5, 1, 30),
    datetime(2017, 11, 6),
    datetime(2017, 11, 6, 12),
    datetime(2017, 12, 1),
    datetime(2017, 12, 4),
]
_ARRIVALS = [
    boundary + timedelta(microseconds=offset)
    for boundary in _BOUNDARY_TIMESTAMPS
    for offset in (-1, 0, 1)
]

_EXTREME_IDS = [0, -7, 2**26, 2**40, 2**63 - 1, -(2**63)]
_MONEY = ["5", "5", "12.5", "40", "99.8", "0.0001", "600"]
_EDGE_CASE_MONEY = [
    None,
    "0",
    "-5",
    "-900",
    "999999999999999.9999",
    "-999999999999999.9999",
]
_AMOUNTS = ["5", "5.00", "-5", "12.50", "-12.5", "0.40", "0.5", "-0.5", "99.80", "40"]
EDGE_CASE_AMOUNTS = [
    *[
        None,
        "0",
        "0 ",
        " 0",
        "0.00",
        "-0",
        " 5 ",
        "+5",
        "5.",
        ".5",
        "-.005",
        "0.004999",
        "007",
    ],
    *["999999999999999.999", "1." + "4" * 60, "1234567890123456"],
    *["", " ", ".", "+", "1e2", "1,204.50", "88.10-", "5\n", "\t5", "NaN", "\uff15"],
]
_DATE_KEYS = [f"{day:%Y%m%d}" for day in [*_DAYS, date(2017, 10, 4), date(2017, 10, 5)]]
EDGE_CASE_DATE_KEYS = [
    *[
        None,
        "",
        "2",
        "2017114",
        "201711041",
        "20171131",
        "20170229",
        "20160229",
        "20171104 ",
    ],
    *[
        " 20171104",
        "20171104\n",
        "2017-11-04",
        "18991231",
        "19000101",
        "00000000",
        "99991225",
    ],
]
_LOANS = [f"L{number}" for number in range(25)]
_EDGE_CASE_LOANS = [
    None,
    "l1",
    "L1 ",
    " L1",
    "1L1",
    "L1.",
    "é",
    "É",
    "\uffee",
    *EDGE_CASE_STRINGS,
]
_TRUCKS = ["T1", "T2", "T3", "T11", "T", "RENTAL"]
_EDGE_CASE_TRUCKS = [None, "", " ", "t1", "T1 ", " T1", "1", "rental  ", "unlisted"]
_CODES = [f"IC{number}" for number in range(6)]
_EDGE_CASE_CODES = [None, "ic1", "IC1 ", " IC1", *EDGE_CASE_STRINGS]
_TYPES = [
    (51, "Custom Quote"),
    (52, "Off Day Loading"),
    (53, "Dock Delay 30"),
    (54, "Transfer/Dock Delay 1 Hour"),
    (55, "custom quote "),
    (56, "GUARANTEES"),
    (63, "Stops Over $3000"),
    (63, "stops over $3000"),
    (63, "Custom Quote"),
    (63, "Stairs"),
    (64, "Stops Over $3000"),
    (1, "Credit"),
]
_EDGE_CASE_TYPES = [
    (53, None),
    (63, None),
    (None, "Custom Quote"),
    (None, None),
    (57, ""),
]


def generate_dirty_rows(seed, size=900):
    """Return rows for all input tables, keyed by name. `size` is the largest base row count."""
    rng = random.Random(seed)

    def pick(typical_values, edge_cases=(), edge_case_rate=0.2):
        return rng.choice(
            edge_cases
            if edge_cases and rng.random() < edge_case_rate
            else typical_values
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        rows += rng.choices(rows, k=count // 10)
        rng.shuffle(rows)
        return rows

    payment_ids = range(1, size // 2)
    dispatch_ids = range(size // 6)
    stop_ids = range(size // 3)

    def make_payment():
        return (
            pick(payment_ids, [None, 1, *_EXTREME_IDS], 0.1),
            pick(_LOANS, _EDGE_CASE_LOANS),
            pick(_DATE_KEYS, EDGE_CASE_DATE_KEYS),
            *[pick(_AMOUNTS, EDGE_CASE_AMOUNTS, 0.15) for _ in range(3)],
            pick([""], [None, " ", "\t", "Y", "Y", "y "]),
            pick([""], [None, "  ", "PY", "PY"]),
            pick(["PY", "ST", "RT"], [None, "st", "rt ", " ST", ""]),
            pick([None, "memo"], [*EDGE_CASE_STRINGS, "long " * 2000]),
            pick(_ARRIVALS),
        )

    def make_posting():
        payment_id = pick(payment_ids, _EXTREME_IDS, 0.02)
        id_variants = [
            f"{payment_id} ",
            f" {payment_id}",
            f"0{payment_id}",
            f"+{payment_id}",
            f"{payment_id}.0",
        ]
        invalid_ids = [None, "", "NA", "NA", "NA", "na ", "x1", "X1", "-0", "9" * 19]
        return (
            pick([str(payment_id)], id_variants + invalid_ids, 0.5),
            pick(["27506"], [None, "27506 ", " 27506", "027506", "11111"]),
            pick([""], [None, " ", "R", "\t"]),
            pick(_MONEY, _EDGE_CASE_MONEY),
            pick(_ARRIVALS),
        )

    def make_account():
        account_numbers = [f"A{number}" for number in range(40)]
        return pick(_LOANS, _EDGE_CASE_LOANS, 0.4), pick(
            account_numbers, [None, "a1 ", "L2", *EDGE_CASE_STRINGS], 0.4
        )

    def make_branch(branch_id):
        locations = ["North", "NORTH ", "north", "South", "West", None]
        division = pick(
            [(5, "East"), (5, "east "), (2, "West")], [(5, None), (None, "East")]
        )
        return branch_id, pick(locations, EDGE_CASE_STRINGS), *division

    def pick_branch_id():
        return pick(range(16), [None, 99, -1], 0.1)

    def pick_business_uid():
        return pick(range(12), [None, 99], 0.1)

    def pick_truck_key():
        return pick(_TRUCKS, _EDGE_CASE_TRUCKS), pick([11, 11, 1], [None, 7, 111])

    def make_dispatch():
        return (
            pick(dispatch_ids, _EXTREME_IDS, 0.05),
            pick(_DAYS, [None, None, date(1899, 12, 30), date(1969, 12, 31)], 0.05),
            *pick_truck_key(),
            pick_business_uid(),
            pick(
                ["0", "200.9", "201", "250.9", "251", "301"],
                [None, "-0.1", "99999999.9"],
            ),
            pick(_MONEY, _EDGE_CASE_MONEY),
            pick([None, "40"], _EDGE_CASE_MONEY),
            pick(_ARRIVALS),
        )

    def make_stop():
        return (
            pick(stop_ids, _EXTREME_IDS, 0.02),
            pick(dispatch_ids, [None, *_EXTREME_IDS], 0.1),
            pick([None, 0, 3, 7], [1, 9, -3]),
            pick([None], EDGE_CASE_STRINGS),
            pick(_ARRIVALS),
        )

    def make_charge():
        return (
            pick(range(60), [None, 999], 0.05),
            pick(
                ["dispatch", "stop", "adjustment"],
                ["DISPATCH", "Stop ", " stop", "", "other"],
            ),
            pick(dispatch_ids, [None, *_EXTREME_IDS], 0.1),
            pick(stop_ids, [None, *_EXTREME_IDS], 0.1),
            pick(_MONEY, _EDGE_CASE_MONEY),
            pick(_SATURDAYS, [None, *_DAYS, *_EXTREME_DATES]),
            pick([True], [False, None]),
            pick(_ARRIVALS),
        )

    def make_withholding():
        week_end = pick(_SATURDAYS, [None, *_DAYS, *_EXTREME_DATES])
        return (
            pick_business_uid(),
            week_end,
            *[pick(_MONEY, _EDGE_CASE_MONEY) for _ in range(5)],
        )

    def make_premium():
        week_ends = [
            pick(_SATURDAYS[1:], [None, *_DAYS[4:]]) for _ in range(rng.randrange(4))
        ]
        month = pick([201710, 201711], [None])
        return (
            pick(_CODES, _EDGE_CASE_CODES),
            month,
            pick(_MONEY, _EDGE_CASE_MONEY),
            pick([week_ends], [None]),
        )

    def make_acknowledgement():
        return (
            pick(payment_ids, [None, *_EXTREME_IDS], 0.1),
            pick([1, 2, 2, 3, 4], [None, 0, 99], 0.1),
            pick([True, False, False], [None], 0.1),
            pick(["", "closed"], [None, "Closed ", *EDGE_CASE_STRINGS]),
            pick(_ARRIVALS[:3]),
        )

    charges = generate_with_duplicates(size, make_charge)
    redelivered = [
        (*row[:-1], pick(_ARRIVALS)) for row in rng.choices(charges, k=size // 10)
    ]
    return {
        "payments": generate_with_duplicates(size, make_payment),
        "postings": generate_with_duplicates(size // 2, make_posting),
        "accounts": generate_with_duplicates(70, make_account),
        "branches": [make_branch(branch_id) for branch_id in range(-1, 16)],
        "charge_rates": [
            (rate_id, *pick(_TYPES, _EDGE_CASE_TYPES), pick_branch_id())
            for rate_id in range(60)
        ],
        "businesses": [(uid, pick(_CODES, _EDGE_CASE_CODES, 0.5)) for uid in range(12)],
        "trucks": generate_with_duplicates(
            24, lambda: (*pick_truck_key(), pick_branch_id())
        ),
        "dispatches": generate_with_duplicates(size // 3, make_dispatch),
        "stops": generate_with_duplicates(size // 2, make_stop),
        "charges": charges + redelivered,
        "compensation": generate_with_duplicates(60, make_withholding),
        "insurance": generate_with_duplicates(30, make_premium),
        "upload_acknowledgements": generate_with_duplicates(size, make_acknowledgement),
    }
