"""Generate a small random library dataset with data as dirty as the schemas allow.

All names, titles and corrupted import lines are synthetic. ID ranges are small, so rule conflicts
are frequent. Keys are skewed: one ID per table receives about a third of the foreign keys to it.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from lendlake.policy import AUTHOR_ROLES, DEFAULT_AS_OF, GENRES
from lendlake.schema import STORED_TABLES

TABLE_SIZES = {
    "countries": 5,
    "authors": 30,
    "books": 40,
    "book_authors": 110,
    "libraries": 7,
    "employees": 12,
    "copies": 120,
    "users": 50,
    "loans": 260,
}
NAMES = ["Ana", "ana", " Ana ", "Željka", "ŽELJKA", "Z\u030celjka", "", "𝒵oran"]
SURNAMES = [
    "Kos",
    "kos ",
    "Koss",
    "Kosš",
    "Ros",
    "Rosa",
    "os",
    "",
    "o",
    "𝒵os",
    "Sok",
    "x" * 51,
]
TITLES = [
    "Atlas",
    "atlas",
    " Atlas ",
    "Crni  čaj",
    "CRNI ČAJ",
    'Rekao "da", \\',
    "",
    "Zima\t",
]
HOURS = [
    "08:00:00",
    "20:00:00",
    "02:30:00",
    "08:00:00",
    "24:00:00",
    "8:00",
    "09:00:00\n",
]
BAD_FIELDS = [
    "\\N",
    "",
    " ",
    "DEFAULT",
    "default",
    "null",
    "+1",
    "1 ",
    "1\n",
    "1.5",
    "1.",
    "1e3",
    "-",
    "٣",
    "007",
    "-0",
    "2147483648",
    "9223372036854775808",
    "123456789.00",
    "1.234",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "0001-01-01",
    "1582-10-10",
    "2024-1-05",
    "2024-01-05 ",
    "24:00:00",
    "23:59:59",
    "M  ",
    "MM",
    "𝒵",
    "lektira",
    "Lektira ",
    "Glavni",
    "y" * 50 + "   ",
    "y" * 151,
]
FEED_START = datetime(2024, 1, 15)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all tables and feeds."""
    generator = _LibraryDataGenerator(random.Random(seed))
    tables = {
        name: [generator.row(name, key) for key in keys]
        for name, keys in generator.ids.items()
    }
    links = [generator.row("loans_copies", None) for _ in range(420)]
    return tables | {
        "loans_copies": links + links[:20],
        "desk_requests": generator.desk_requests(700),
        "import_lines": generator.import_lines(900),
    }


class _LibraryDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance, self.pick = rng, rng.choice
        self.ids = {
            name: [1, 0, -7, 2**40, *rng.sample(range(2, 2 * size), size - 4)]
            for name, size in TABLE_SIZES.items()
        }

    def pointer(self, table: str) -> int | None:
        draw = self.chance.random()
        if draw < 0.12:
            return None if draw < 0.05 else self.pick([900, 901, 902, 903])
        return 1 if draw < 0.42 else self.pick(self.ids[table])

    def person(self) -> tuple:
        birth_date = self.pick([date(1900, 1, 1), date(2008, 2, 29), date(1979, 1, 10)])
        return self.pick(NAMES), self.pick(SURNAMES), birth_date

    def row(self, table: str, key: object) -> tuple:
        pick, foreign_key = self.pick, self.pointer
        gender = pick(["M", "Ž", "F", "m", "Z\u030c", "", None])
        match table:
            case "countries":
                salary = Decimal(pick(["0.00", "1200.50", "99999999.99"]))
                return (
                    key,
                    pick(["Dol", "Brijeg", "Čret"]),
                    pick([0, 4_000_000]),
                    salary,
                )
            case "authors":
                return key, *self.person(), foreign_key("countries"), gender
            case "books":
                release_date = date(pick([2018, 2019, 2023, 2024]), 1, 1) - timedelta(
                    pick([0, 1])
                )
                return (
                    key,
                    pick(TITLES),
                    release_date,
                    pick([*GENRES, GENRES[0], None, "Roman"]),
                )
            case "book_authors":
                return (
                    key,
                    foreign_key("books"),
                    foreign_key("authors"),
                    pick([*AUTHOR_ROLES, "glavni"]),
                )
            case "libraries":
                return key, pick(["Centar", "Obala"]), pick(HOURS), pick(HOURS)
            case "employees":
                return key, foreign_key("libraries"), *self.person(), gender
            case "copies":
                return key, foreign_key("books"), foreign_key("libraries")
            case "users":
                return key, *self.person(), gender
            case "loans":
                loan_date = DEFAULT_AS_OF - timedelta(
                    self.chance.randint(-3, pick([5, 50, 800]))
                )
                due_date = self.days_after(loan_date, [None, -5, 0, 20, 20, 20, 90])
                return_date = self.days_after(
                    loan_date, [None, None, None, -2, 0, 1, 9, 20, 21, 150]
                )
                return (
                    key,
                    foreign_key("libraries"),
                    foreign_key("users"),
                    loan_date,
                    due_date,
                    return_date,
                )
        return foreign_key("loans"), foreign_key("copies")

    def days_after(self, start_date: date, offsets: list[int | None]) -> date | None:
        offset = self.pick(offsets)
        return None if offset is None else start_date + timedelta(offset)

    def desk_requests(self, count: int) -> list[tuple]:
        """Generate requests in `seq` order, with some redelivered later as duplicates."""
        requests = []
        for i in range(count):
            kind = self.pick(
                ["checkout"] * 5
                + ["link"] * 5
                + ["extend"] * 4
                + ["return"] * 3
                + ["Link"]
            )
            requested_at = FEED_START + timedelta(
                days=i * 16 // count - self.pick([0, 0, 0, 3]),
                minutes=30 * self.chance.randrange(6),
                microseconds=self.pick([0, 0, 1]),
            )
            days = self.pick(
                [-14, -5, 0, 7, 7, 14, 20, 30, 45, 61, 2**31 - 1, -(2**31)] * 4 + [None]
            )
            foreign_keys = map(self.pointer, ("libraries", "users", "copies", "loans"))
            requests.append((i * 1000 - 5000, kind, requested_at, *foreign_keys, days))
            if self.chance.random() < 0.05:
                requests.append(self.pick(requests))
        return requests

    def import_lines(self, count: int) -> list[tuple]:
        lines = []
        for line_id in self.chance.sample(range(-50, 10 * count), count):
            table = self.pick(
                [*STORED_TABLES, "loans", "loans", "users", "copies", "loans_copies"]
            )
            sampled_key = self.pointer(table) if table in TABLE_SIZES else None
            key = (
                self.pick(["DEFAULT", 900, 901, 902, sampled_key])
                if table in TABLE_SIZES
                else None
            )
            operation = self.pick(["insert"] * 12 + ["update"] * 10 + ["delete"])
            if operation == "update" and table in TABLE_SIZES:
                key = self.pick([key, self.pointer(table), self.pointer(table)])
            fields = [
                "\\N" if value is None else str(value) for value in self.row(table, key)
            ]
            if self.chance.random() < 0.35:
                fields[self.chance.randrange(len(fields))] = self.pick(BAD_FIELDS)
            payload = "\t".join(fields)
            payload = self.pick([payload] * 40 + [None, "", f"{payload}\t"])
            changed_at = FEED_START + timedelta(minutes=self.chance.randrange(12))
            target_table = self.pick([table] * 40 + [table.upper(), ""])
            lines.append(
                (
                    line_id,
                    self.chance.randint(1, 4),
                    target_table,
                    operation,
                    changed_at,
                    payload,
                )
            )
        return lines
