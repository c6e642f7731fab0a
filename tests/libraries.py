"""Test input data. All names, titles and CSV lines, including malformed ones, are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def loans(*rows: tuple) -> list[tuple]:
    """Build loan rows from ``(book_id, member_id, start, end)`` with ISO dates. IDs start at 1."""
    return [
        (loan_id, book, member, parse_date(start), parse_date(end))
        for loan_id, (book, member, start, end) in enumerate(rows, start=1)
    ]


def make_change(
    change_id,
    loan_id,
    op,
    timestamp="2025-10-02T10:00",
    book=1,
    member=1,
    start=None,
    end=None,
):
    changed_at = datetime.fromisoformat(timestamp).replace(tzinfo=UTC)
    if op == "delete":
        return (change_id, loan_id, op, changed_at, None, None, None, None)
    return (
        change_id,
        loan_id,
        op,
        changed_at,
        book,
        member,
        parse_date(start),
        parse_date(end),
    )


# Small enough to verify by hand. Covers duplicate names, a duplicate title, an author without
# books, a book without an author, no loans starting in February, a three-way tie in January, and
# members whose last loan is exactly 180 and 181 days before 2025-10-01.
SMALL_LIBRARY = {
    "authors": [(1, "Hugo"), (2, "Dumas"), (3, "Dumas"), (4, "Sand")],
    "members": [
        (1, "Ana"),
        (2, "Ben"),
        (3, "Ben"),
        (4, "Chloe"),
        (5, "Dev"),
        (6, "Eli"),
    ],
    "books": [
        (1, "Alpha", 1, 1),
        (2, "Beta", 1, 0),
        (3, "Gamma", 2, 1),
        (4, "Gamma", 3, 1),
        (5, "Delta", 3, 1),
        (6, "Omega", None, 0),
    ],
    "loans": loans(
        (1, 1, "2024-12-31", "2025-01-10"),
        (1, 1, "2025-01-01", "2025-01-08"),
        (1, 2, "2025-01-05", "2025-01-05"),
        (2, 3, "2025-01-05", None),
        (3, 1, "2025-01-05", "2025-01-19"),
        (4, 2, "2025-01-31", "2025-02-03"),
        (3, 1, "2025-03-02", "2025-03-09"),
        (4, 2, "2025-03-02", None),
        (3, 5, "2025-04-03", "2025-04-05"),
        (3, 4, "2025-04-04", None),
    ),
}

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "   ",
        " ",
        "\t",
        "a\nb",
        "a, b",
        "a | b",
        "back\\slash",
        '"quoted"',
    ),
    *("Élise", "Élise", "elise", "ELISE", "elise ", "Eliza", "́", "Straße", "STRASSE"),
    *("ΟΔΥΣΣΕΥΣ", "Οδυσσεύς", "Йосиф", "иосиф", "ガク", "カク", "한", "한"),
    *("İpek", "ipek", "Øre", "Ore", "＊star", "📚 reader", "x" * 3000),
]

_EDGE_CASE_DATES = [
    *(
        "1000-01-01",
        "1582-10-10",
        "1970-01-01",
        "2024-07-04",
        "2024-07-05",
        "2024-12-31",
    ),
    *(
        "2025-01-01",
        "2025-04-03",
        "2025-04-04",
        "2025-10-01",
        "2025-10-02",
        "2025-12-31",
    ),
    *("2026-01-01", "9999-01-31"),
]

# Pairs of (CSV line, expected status).
CSV_LINES = [
    ("loan_id,book_id,member_id,start_date,end_date", "skipped"),
    ("  loan_id ", "skipped"),
    ("", "skipped"),
    ("    ", "skipped"),
    ("\t", "bad_shape"),
    ("1,2,3,2025-01-01", "bad_shape"),
    ("1,2,3,2025-01-01,,", "bad_shape"),
    ('1,"2,5",3,2025-01-01,', "bad_shape"),
    ("," * 5000, "bad_shape"),
    (",,,,", "bad_id"),
    ("LOAN_ID,2,3,,", "bad_id"),
    ("\\N,2,3,2025-01-01,", "bad_id"),
    ("-1,2,3,2025-01-01,", "bad_id"),
    ("1,+2,3,2025-01-01,", "bad_id"),
    ("1,2,3.0,2025-01-01,", "bad_id"),
    ("1,2,٣,2025-01-01,", "bad_id"),
    ("1,2\n,3,2025-01-01,", "bad_id"),
    ("1,\t2,3,2025-01-01,", "bad_id"),
    ("9223372036854775808,2,3,not a date,", "bad_id"),
    ("1,2,3,2025-02-29,", "bad_date"),
    ("1,2,3,2025-13-01,", "bad_date"),
    ("1,2,3,0999-12-31,", "bad_date"),
    ("1,2,3,2025-1-1,", "bad_date"),
    ("1,2,3,01/02/2025,", "bad_date"),
    ("1,2,3,2025-01-01T10:00:00,", "bad_date"),
    ("1,2,3,2025-01-01 24:00:00,", "bad_date"),
    ("1,2,3,2025-01-01 10:00:60,", "bad_date"),
    ("1,2,3,2025-01-01  10:00:00,", "bad_date"),
    ("1,2,3,2025-01-01,2025-01-02\r", "bad_date"),
    ("1,2,3,2025-01-01,2025-01-02\n", "bad_date"),
    ("7,2,3,2025-01-01,", "superseded"),
    ("7,2,3,2025-01-01,", "superseded"),
    ("0" * 40 + "7, 2 ,3 , 2025-01-01 23:59:59 ,2024-02-29", "loaded"),
    ("7,2,3,2025-01-01,never", "bad_date"),
    ("9223372036854775807,\\N,, \\N ,", "loaded"),
    ("0,0,0,1000-01-01,1582-10-10", "loaded"),
]


def _make_messy_library(rng: random.Random) -> dict[str, list[tuple]]:
    """Generate skewed data: one member, book, author, day and change each get ~1/3 of the rows."""

    def generate_ids(count: int) -> list[int]:
        return [rng.getrandbits(64) - 2**63 for _ in range(count - 3)] + [
            -(2**63),
            0,
            2**63 - 1,
        ]

    def pick_foreign_key(ids: list[int]) -> int | None:
        popular_id = rng.choice(ids[-10:])
        orphan_id = rng.randint(1, 3)
        choices = [
            ids[0],
            None,
            orphan_id,
            popular_id,
            rng.choice(ids[: len(ids) * 2 // 3]),
        ]
        return rng.choices(choices, weights=[33, 6, 6, 20, 35])[0]

    def generate_loan_values() -> tuple:
        base_date = date(2024, 3, 1) + timedelta(rng.randrange(0, 580, 3))
        starts = [
            date(2025, 1, 15),
            None,
            parse_date(rng.choice(_EDGE_CASE_DATES)),
            base_date,
        ]
        start = rng.choices(starts, weights=[33, 3, 6, 58])[0]
        end = (
            None
            if rng.random() < 0.15
            else (start or base_date) + timedelta(rng.randint(-3, 40))
        )
        return pick_foreign_key(books), pick_foreign_key(members), start, end

    def generate_change(change_id: int) -> tuple:
        op = rng.choice(
            ["insert", "insert", "update", "update", "update", "delete", "DELETE"]
        )
        changed_at = datetime(2025, 10, 2, 22, tzinfo=UTC) + timedelta(
            days=rng.choice([0, 1, 180, 181, -21000]),
            microseconds=rng.randrange(15 * 10**9),
        )
        book, member, start, end = (
            (None,) * 4 if op == "delete" else generate_loan_values()
        )
        end = changed_at.date() if end and rng.random() < 0.5 else end
        return (
            change_id,
            rng.choice(changed_loan_ids),
            op,
            changed_at,
            book,
            member,
            start,
            end,
        )

    authors = generate_ids(24)
    members = generate_ids(90)
    books = generate_ids(240)
    loan_ids = generate_ids(3000)
    changed_loan_ids = loan_ids[-30:] + list(range(1, 30))
    changes = [generate_change(change_id) for change_id in generate_ids(160)]
    changes += rng.sample(changes, 40) + [changes[0]] * 100
    rng.shuffle(changes)
    lines = ["5,1,1,2025-01-01,"] * 400 + [line for line, _ in CSV_LINES] * 20
    return {
        "authors": [(author, rng.choice(EDGE_CASE_TEXTS)) for author in authors],
        "members": [(member, rng.choice(EDGE_CASE_TEXTS)) for member in members],
        "books": [
            (
                book,
                rng.choice(EDGE_CASE_TEXTS),
                pick_foreign_key(authors),
                rng.choice([0, 1, 1, None, 2, -1]),
            )
            for book in books
        ],
        "loans": [(loan_id, *generate_loan_values()) for loan_id in loan_ids],
        "loan_changes": changes,
        "loan_csv_lines": list(zip(generate_ids(len(lines)), lines)),
    }


MESSY_LIBRARY = _make_messy_library(random.Random(7))
