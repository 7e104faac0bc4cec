"""Small synthetic source tables in which nearly every row is an edge case.

Values are sampled from short lists to produce duplicate keys, tied dates and null-to-null
comparisons.
"""

from datetime import date, datetime
from random import Random

INT_MAX = 2**31 - 1

CUSTOMER_IDS = [None, -5, 0, 2**40, *range(1, 26)]
CUSTOMER_NUMBERS = [None, "", "  ", "kn1", "KN1 ", *(f"KN{n}" for n in range(1, 40))]
NAMES = [None, "", "  ", "Ana", " Ana ", "\tAna", "Ana\u00a0"]
NAMES += ["Zoe\u0308", "\uff21", "\U0001f332" * 51]
DATES = [
    None,
    date(2020, 2, 29),
    date(2021, 1, 1),
    date(2021, 1, 2),
    date(2024, 12, 31),
]
PRODUCT_NUMBERS = [f"P-{n}" for n in range(1, 9)]
PRODUCT_KEYS = [
    None,
    "",
    "AB-CD",
    "XX-YY-P-1",
    "NO-NE-P-2",
    "AB-CD-UNSOLD",
    *(f"AB-CD-{number}" for number in PRODUCT_NUMBERS[:4]),
    *(f"EF-GH-{number}" for number in PRODUCT_NUMBERS[4:]),
]
START_TIMESTAMPS = [
    None,
    datetime(2020, 1, 1),
    datetime(2020, 1, 1, 23, 59, 59),
    datetime(2022, 3, 13, 2, 30),
    datetime(2023, 2, 28),
    datetime(2025, 1, 1),
]
VALID_DATE_INTS = [
    20210131,
    20210201,
    20220131,
    20220313,
    20230228,
    20240229,
    20250630,
    20251226,
]
INVALID_DATE_INTS = [
    None,
    0,
    -20230101,
    -1234567,
    5489,
    202301011,
    20230229,
    20231301,
    20230100,
    10000000,
]
BOUNDARY_DATE_INTS = [
    15821010,
    18991231,
    19000101,
    19000229,
    20500101,
    20500102,
    20251225,
    20250701,
]
ARRIVAL_TIMESTAMPS = [
    datetime(2026, 1, 2),
    datetime(2026, 1, 2, 0, 59, 59, 999999),
    datetime(2026, 1, 20, 12),
    datetime(2026, 3, 8, 2, 30),
]

# CSV field values by column type, as (parseable, deliberately malformed) lists.
FIELDS = {
    "int": (
        ["", "7", "+7", "-0", "000000000000000000000012", "-2147483648", "20230101"],
        [
            "2147483648",
            "1.0",
            " 7",
            "7 ",
            '"7"',
            "NULL",
            "-",
            "1e3",
            "\u0667",
            "7\u2028",
            "7\t",
        ],
    ),
    "bigint": (
        ["", "1", "2", "3", "9223372036854775807"],
        ["9223372036854775808", "x", "0x1F"],
    ),
    "date": (
        ["", "2024-02-29", "2021-01-01", "1582-10-10"],
        [
            "2023-02-29",
            "2023-1-1",
            "20230101",
            "2023-01-01 00:00:00",
            "0000-01-01",
            "2023",
        ],
    ),
    "timestamp": (
        ["", "2020-01-01", "2022-03-13 02:30:00"],
        [
            "2020-01-01 24:00:00",
            "2020-01-01T00:00:00",
            "2020-01-01 10:00",
            "2020-01-01 10:00:60",
        ],
    ),
    "text": (
        ["", " ", '"a"', "#a", "\\", "\tb ", "M", "DE", "東京", "a\x00b"],
        ['"a,b"'],
    ),
    "number": (["", "KN1", "KN2", "NASKN1", "KN-2"], ["a,b"]),
    "key": (["", "AB-CD-P-1", "AB-CD-P-2"], ["a,b"]),
    "product": (["", "P-1", "P-2", "P-3"], ["a,b"]),
    "category": (["", "AB_CD", "EF_GH", "IJ_KL", "MN_OP"], ["a,b"]),
}
LAYOUTS = {
    "crm_cust_info": "bigint number text text text text date",
    "crm_prd_info": "bigint key text int text timestamp timestamp",
    "crm_sales_details": "text product bigint int int int int int int",
    "erp_cust_az12": "number date text",
    "erp_loc_a101": "number text",
    "erp_px_cat_g1v2": "category text text text",
    "some_other_table": "int text",
}
FILE_NAMES = ["plain.csv", "_odd name+100%=ä/../x.csv", ""]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every source table, keyed by table name."""
    rng = Random(seed)
    choice = rng.choice

    def make_customer() -> tuple:
        marital_status = choice([None, "", "S", " m ", "Married"])
        gender = choice([None, "F", "m ", "\tF", "X"])
        names = choice(NAMES), choice(NAMES)
        return (
            choice(CUSTOMER_IDS),
            choice(CUSTOMER_NUMBERS),
            *names,
            marital_status,
            gender,
            choice(DATES),
        )

    def make_product() -> tuple:
        cost = choice([None, -1, 0, 99, 100, 499, 500, 1000, INT_MAX])
        product_line = choice([None, "", "M ", "r", " S", "T", "Road"])
        id_and_key = choice([None, *range(1, 30)]), choice(PRODUCT_KEYS)
        return (
            *id_and_key,
            choice(NAMES),
            cost,
            product_line,
            choice(START_TIMESTAMPS),
            choice(START_TIMESTAMPS),
        )

    def make_sales_line() -> tuple:
        order_number = choice([None, "", "so1", *(f"SO{n}" for n in range(1, 30))])
        product_number = choice([None, "", "p-1", "P-1 ", "P-99", *PRODUCT_NUMBERS * 2])
        date_ints = [
            choice(VALID_DATE_INTS * 4 + INVALID_DATE_INTS + BOUNDARY_DATE_INTS)
            for _ in range(3)
        ]
        edge_case_measures = (
            choice([None, 0, -7, -10, 7, 10, 5000, -INT_MAX - 1]),
            choice([None, 0, -1, -2, 1, 2, 40_000]),
            choice([None, 0, -5, 5, 2500, INT_MAX, -INT_MAX - 1]),
        )
        valid_measures = choice([(10, 2, 5), (2500, 1, 2500)])
        return (
            order_number,
            product_number,
            choice([99, *CUSTOMER_IDS[:-3]]),
            *date_ints,
            *choice([edge_case_measures, valid_measures]),
        )

    def make_erp_customer() -> tuple:
        birthdates = [
            date(1899, 12, 31),
            date(1900, 1, 1),
            date(1996, 1, 1),
            date(1996, 1, 2),
        ]
        birthdates += [
            None,
            date(1976, 1, 1),
            date(1980, 2, 29),
            date(2026, 1, 1),
            date(2026, 1, 2),
        ]
        customer_number = choice(CUSTOMER_NUMBERS)
        cid = (
            customer_number
            and choice(["NAS", "NAS", "", "nas", "NASNAS"]) + customer_number
        )
        return (
            cid,
            choice(birthdates),
            choice([None, "", "M", " male", "F ", "FEMALE", "other"]),
        )

    def make_location() -> tuple:
        customer_number = choice(CUSTOMER_NUMBERS)
        cid = customer_number and customer_number.replace(
            "KN", choice(["KN-", "KN-", "K-N-", "KN\u2013"])
        )
        return cid, choice(
            [None, "", "  ", "US", " USA", "us", "DE ", "France", "Korea, South"]
        )

    def generate_with_duplicates(row_factory, count: int) -> list[tuple]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.sample(rows, count // 8)

    def generate_change_records(row_factory, count: int) -> list[tuple]:
        rows = generate_with_duplicates(
            lambda: (*row_factory(), choice(ARRIVAL_TIMESTAMPS)), count
        )
        return rows + [(*row[:-1], choice(ARRIVAL_TIMESTAMPS)) for row in rows[::7]]

    return {
        "crm_cust_info": generate_with_duplicates(make_customer, 50),
        "crm_prd_info": generate_with_duplicates(make_product, 45),
        "crm_sales_details": generate_with_duplicates(make_sales_line, 400),
        "erp_cust_az12": generate_with_duplicates(make_erp_customer, 50),
        "erp_loc_a101": generate_with_duplicates(make_location, 45),
        "erp_px_cat_g1v2": [
            ("AB_CD", "Tents", "Domes", "Yes"),
            ("EF_GH", "Boats ", " Canoes", "no"),
            ("EF_GH", "Boats", None, None),
            ("XX_YY", None, "Spares", "No "),
            ("XX_YY", None, "Spares", "No "),
            ("UN_US", "Unused", "Unused", "No"),
            (None, "Tents", "Unsorted", "No"),
        ],
        "crm_cust_delta": generate_change_records(make_customer, 40),
        "crm_prd_delta": generate_change_records(make_product, 20),
        "crm_sales_delta": generate_change_records(make_sales_line, 200),
        "extract_lines": _generate_extract_lines(rng),
    }


def _generate_extract_lines(rng: Random) -> list[tuple]:
    def make_csv_line(layout: str) -> str:
        fields = [
            rng.choice(FIELDS[field_type][rng.random() < 0.08])
            for field_type in layout.split()
        ]
        return ",".join(fields[:-1] if rng.random() < 0.05 else fields)

    rows = []
    for table, layout in LAYOUTS.items():
        for file_name in (
            FILE_NAMES if table == "crm_sales_details" else [f"{table}.csv"]
        ):
            header = rng.choice(["", make_csv_line(layout), layout.replace(" ", ",")])
            body = [make_csv_line(layout) for _ in range(len(layout.split()) ** 2)]
            lines = [header, *body, "", "   ", "\t", header, *body[:2]]
            rows += [
                (file_name, line_number, table, line)
                for line_number, line in enumerate(lines, start=1)
            ]
    rng.shuffle(rows)
    return rows
