"""Sample library dataset with each kind of data quality issue, small enough to verify by hand."""

from datetime import date, datetime
from decimal import Decimal

from lendlake.policy import ART, MAIN_AUTHOR, SCHOOL_READING, SCIENCE, SECONDARY_AUTHOR

day = date.fromisoformat

LOANS = {
    # Checked out on a Friday and returned three days late on a Sunday.
    1: (1, 1, 1, day("2023-12-01"), day("2023-12-21"), day("2023-12-24")),
    # Checked out on a Sunday and overdue on Saturday, Sunday and Monday, January 13-15.
    2: (2, 1, 1, day("2023-12-31"), day("2024-01-12"), None),
    3: (3, 2, 1, day("2023-12-31"), day("2024-01-15"), None),
    4: (4, 2, 3, day("2022-12-05"), None, day("2022-12-05")),
    5: (5, None, None, day("2023-11-30"), day("2023-11-29"), day("2023-11-28")),
    6: (6, 3, 3, day("2024-01-16"), day("2024-03-18"), None),
}
LINES = {
    1: ("users", "insert", "DEFAULT\tEva\tKos\t2000-01-01\t\\N"),
    2: ("users", "insert", "1\t\\N\t\t2023-02-29\tMŽ"),
    3: ("books", "insert", "50\tNovi\t2020-01-01\tlektira"),
    4: ("books", "insert", "050\tNovi\t\\N\tlektira"),
    5: ("copies", "insert", "8\t50\t7"),
    6: ("copies", "insert", "\\N\t1\t1"),
    7: ("copies", "update", "DEFAULT\t60\tx"),
    8: ("libraries", "update", "1\tCentar\t24:00:00\t20:00:00"),
    9: ("copies", "insert", "\\N\t77"),
    10: ("copies", "insert", "9\t1\t\\N"),
}
LINK_REQUESTS = [
    (1, 6),
    (6, None),
    (4, 1),
    *[(6, 1)] * 3,
    (6, 2),
    (None, 2),
    (9, 2),
    (6, 99),
]

_BORN = day("1980-01-01")
_NOON = datetime(2024, 1, 15, 12)

TABLES = {
    "countries": [
        (1, "Hrvatska", 4_000_000, Decimal("1200.50")),
        (2, "Slovenija", 0, Decimal("0.00")),
        (3, "Austrija", 9_000_000, Decimal("2600.00")),
    ],
    "authors": [
        (1, "Ana", "Horvat", _BORN, 1, "Ž"),
        (2, "Ivo", "Kovač", _BORN, 1, "M"),
        (3, "Željka", "Šarić", _BORN, 2, "F"),
        (4, "Sam", "Horvat", _BORN, None, None),
    ],
    "books": [
        (1, "Atlas", day("2019-01-01"), SCIENCE),
        (2, " ATLAS", day("2019-01-01"), SCHOOL_READING),
        (3, "Boje", day("2024-01-10"), ART),
        (4, "Dnevnik", day("2018-05-05"), None),
    ],
    "book_authors": [
        (1, 1, 2, SECONDARY_AUTHOR),
        (2, 1, 3, MAIN_AUTHOR),
        (3, 2, 2, MAIN_AUTHOR),
        (4, None, 2, MAIN_AUTHOR),
        (5, 3, 2, MAIN_AUTHOR),
        (6, 3, 2, SECONDARY_AUTHOR),
        (7, 99, 1, MAIN_AUTHOR),
        (8, 1, None, MAIN_AUTHOR),
    ],
    "libraries": [
        (1, "Centar", "08:00:00", "20:00:00"),
        (2, "Obala", "22:00:00", "02:00:00"),
        (3, "Brdo", "09:00:00", "09:00:00"),
    ],
    "employees": [
        (employee_id, library_id, "Iva", "Bilić", _BORN, "Ž")
        for employee_id, library_id in enumerate([1, 1, None])
    ],
    "copies": [
        (1, 2, 1),
        (2, 1, 1),
        (3, 1, 2),
        (4, 3, 2),
        (5, 4, 1),
        (6, 1, 1),
        (7, None, None),
    ],
    "users": [
        (1, "Mia", "Perić", day("2008-12-15"), "Ž"),
        (2, " mia", "Peric", day("2008-12-15"), None),
        (3, "Luka", "Jurić", day("1900-01-01"), "M"),
        (4, "MIA", "Perica", day("2008-12-15"), "ž"),
    ],
    "loans": list(LOANS.values()),
    "loans_copies": [
        *[(1, 1), (1, 2), (1, 2), (2, 2), (2, 3), (3, 2), (3, 4), (4, 5)],
        *[(5, None), (None, 3), (9, 6)],
    ],
    "desk_requests": [
        (1, "checkout", datetime(2024, 1, 16, 9), 3, 3, 1, None, None),
        (2, "checkout", datetime(2023, 12, 31, 9), 1, 1, 1, None, None),
        (3, "checkout", _NOON, 1, None, 1, None, None),
        (4, "extend", _NOON, 1, 1, None, 2, 5),
        (5, "extend", _NOON, 1, 1, None, 3, 61),
        *(
            (seq, "link", _NOON, 1, 4, copy_id, loan_id, None)
            for seq, (loan_id, copy_id) in enumerate(LINK_REQUESTS, 10)
        ),
    ],
    "import_lines": [
        (line_id, 1, table_name, operation, _NOON, payload)
        for line_id, (table_name, operation, payload) in LINES.items()
    ],
}
