"""Naive row-by-row reference implementations of the business rules, to verify the Spark jobs."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import date, time, timedelta
from decimal import Decimal
from operator import itemgetter

from lendlake.schema import STORED_TABLES, Field

Tables = Mapping[str, list[tuple]]


def get_daily_rate_cents(day: date, is_school_reading: bool) -> int:
    is_weekend = day.isoweekday() > 5
    if 6 <= day.month <= 9:
        return 20 if is_weekend else 40
    if is_school_reading:
        return 50
    return 20 if is_weekend else 30


class ReferenceDesk:
    """Reference lending desk that processes requests in `seq` order."""

    def __init__(self, tables: Tables):
        self.loans = {row[0]: list(row) for row in tables["loans"]}
        self.loans_of_copy = defaultdict(list)
        for loan_id, copy_id in tables["loans_copies"]:
            self.loans_of_copy[copy_id].append(loan_id)
        self.borrower_days = {(row[2], row[3]) for row in tables["loans"]}
        self.owners = {
            copy_id: library_id for copy_id, _, library_id in tables["copies"]
        }
        self.users = {row[0] for row in tables["users"]}
        self.checkouts: list[tuple] = []

    @property
    def links(self) -> list[tuple]:
        return [
            (loan_id, copy_id)
            for copy_id, loan_ids in self.loans_of_copy.items()
            for loan_id in loan_ids
        ]

    def serve(self, requests: Iterable[tuple], *kinds: str) -> dict[int, str]:
        statuses = {}
        for seq, kind, requested_at, _, user_id, copy_id, loan_id, days in sorted(
            set(requests)
        ):
            if kinds and kind not in kinds:
                continue
            match kind:
                case "checkout":
                    statuses[seq] = self._checkout(
                        copy_id, user_id, requested_at.date()
                    )
                case "link":
                    statuses[seq] = self._link(loan_id, copy_id)
                case "extend":
                    statuses[seq] = self._extend(loan_id, days, requested_at.date())
                case "return":
                    statuses[seq] = self._return(loan_id, requested_at.date())
                case _:
                    statuses[seq] = "unknown_kind"
        return statuses

    def _is_open(self, loan_id: int | None) -> bool:
        return loan_id in self.loans and self.loans[loan_id][5] is None

    def _open_links(self, copy_id: int) -> int:
        stored_count = sum(map(self._is_open, self.loans_of_copy[copy_id]))
        return stored_count + sum(checkout[0] == copy_id for checkout in self.checkouts)

    def _checkout(self, copy_id: int | None, user_id: int | None, today: date) -> str:
        if copy_id is None or user_id is None:
            return "null_argument"
        if self._open_links(copy_id):
            return "already_loaned"
        if copy_id not in self.owners:
            return "unknown_copy"
        if user_id not in self.users:
            return "unknown_user"
        if (user_id, today) in self.borrower_days:
            return "second_loan_today"
        self.borrower_days.add((user_id, today))
        self.checkouts.append(
            (copy_id, self.owners[copy_id], user_id, today, today + timedelta(20), None)
        )
        return "accepted"

    def _link(self, loan_id: int | None, copy_id: int | None) -> str:
        if loan_id is not None and loan_id not in self.loans:
            return "unknown_loan"
        if copy_id is not None and copy_id not in self.owners:
            return "unknown_copy"
        if copy_id is not None and self._open_links(copy_id) >= 3:
            return "limit_reached"
        self.loans_of_copy[copy_id].append(loan_id)
        return "accepted"

    def _extend(self, loan_id: int | None, days: int | None, today: date) -> str:
        if not self._is_open(loan_id):
            return "already_returned" if loan_id in self.loans else "unknown_loan"
        due_date = self.loans[loan_id][4]
        if due_date is None or days is None:
            self.loans[loan_id][4] = None
        elif 1 <= due_date.toordinal() + days <= today.toordinal() + 60:
            self.loans[loan_id][4] = due_date + timedelta(days)
        else:
            return "beyond_cap"
        return "accepted"

    def _return(self, loan_id: int | None, today: date) -> str:
        if not self._is_open(loan_id):
            return "already_returned" if loan_id in self.loans else "unknown_loan"
        if today < self.loans[loan_id][3]:
            return "before_loan"
        self.loans[loan_id][5] = today
        return "accepted"


class ReferenceImporter:
    """Insert import lines table by table. Rows requesting a generated ID have key None in `added`."""

    def __init__(self, tables: Tables):
        self.keys = {name: {row[0] for row in tables[name]} for name in STORED_TABLES}
        self.open_loans = {row[0] for row in tables["loans"] if row[5] is None}
        self.open_links = Counter(
            copy_id
            for loan_id, copy_id in tables["loans_copies"]
            if loan_id in self.open_loans
        )
        self.added: dict[str, dict[int, tuple]] = {name: {} for name in STORED_TABLES}

    def insert(self, lines: Iterable[tuple]) -> dict[int, str]:
        table_order = {name: position for position, name in enumerate(STORED_TABLES)}
        inserts = [line for line in lines if line[3] == "insert"]
        inserts.sort(key=lambda line: (table_order.get(line[2], -1), line[0]))
        return {line[0]: self._insert(line[0], line[2], line[5]) for line in inserts}

    def _insert(self, line_id: int, name: str, payload: str | None) -> str:
        parse_status, row = parse_line(name, payload)
        if parse_status != "sound":
            return parse_status
        fields = STORED_TABLES[name].fields
        non_null = [
            (field, value) for field, value in zip(fields, row) if value is not None
        ]
        if any(field.is_key and value in self.keys[name] for field, value in non_null):
            return "duplicate_key"
        if any(
            field.parent and value not in self.keys[field.parent]
            for field, value in non_null
        ):
            return "orphan"
        if name == "loans_copies" and row[1] is not None:
            if self.open_links[row[1]] >= 3:
                return "limit_reached"
            self.open_links[row[1]] += row[0] is not None and row[0] in self.open_loans
        if name == "loans":
            row[4] = row[4] or row[3] + timedelta(20)
            if row[5] is None or row[5] > row[3]:
                row[5] = None
                self.open_loans.add(row[0])
        self.keys[name].add(row[0])
        self.added[name][line_id] = tuple(row)
        return "accepted"


def parse_line(name: str, payload: str | None) -> tuple[str, list | None]:
    """Parse and validate an insert payload; return its status and row (None if invalid)."""
    table = STORED_TABLES.get(name)
    if table is None or payload is None or payload.count("\t") + 1 != len(table.fields):
        return "malformed", None
    raw_fields = list(zip(table.fields, payload.split("\t")))
    try:
        row = [_parse_value(field, text) for field, text in raw_fields]
    except ValueError:
        return "bad_type", None
    if any(field.required and text == "\\N" for field, text in raw_fields):
        return "missing_value", None
    if any(
        f.allowed and value not in (*f.allowed, None)
        for f, value in zip(table.fields, row)
    ):
        return "bad_domain", None
    return "sound", row


def update_in_order(tables: Tables, name: str) -> tuple[dict[int, str], list[tuple]]:
    """Apply one table's updates in timestamp order; return the statuses and the updated table."""
    rows = {row[0]: row for row in tables[name]}
    statuses = {}
    lines = [line for line in tables["import_lines"] if line[2:4] == (name, "update")]
    for line_id, *_, payload in sorted(lines, key=lambda line: (line[4], line[0])):
        status, row = parse_line(
            name, payload and re.sub("^DEFAULT", "no number", payload)
        )
        if status != "sound":
            statuses[line_id] = status
        elif row[0] not in rows:
            statuses[line_id] = "unknown_key"
        elif any(
            violates_constraint(*field_value, tables)
            for field_value in zip(STORED_TABLES[name].fields, row)
        ):
            statuses[line_id] = "orphan"
        else:
            statuses[line_id], rows[row[0]] = "accepted", tuple(row)
    return statuses, list(rows.values())


def apply_latest_updates(tables: Tables) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Apply the latest valid update per key; return each update line's outcome and all tables."""
    keyed_tables = [name for name, table in STORED_TABLES.items() if table.key]
    rows = {name: {row[0]: row for row in tables[name]} for name in keyed_tables}
    lines = [line for line in tables["import_lines"] if line[3] == "update"]
    outcomes, updated_keys = [], set()
    for line_id, _, name, _, _, payload in sorted(
        lines, key=itemgetter(4, 0), reverse=True
    ):
        parse_status, row = parse_line(
            name, payload and re.sub("^DEFAULT", "no number", payload)
        )
        field_values = list(zip(STORED_TABLES[name].fields, row)) if row else []
        key = changed_columns = None
        if parse_status != "sound":
            status = parse_status
        elif row[0] not in rows.get(name, ()):
            status = "unknown_key"
        elif any(
            f.parent and v is not None and v not in rows[f.parent]
            for f, v in field_values
        ):
            status = "orphan"
        elif (name, row[0]) in updated_keys:
            status = "superseded"
        else:
            if name == "loans" and row[5] and row[5] > row[3]:
                row[5] = None
            status, key = "applied", row[0]
            comparisons = zip(STORED_TABLES[name].columns, rows[name][key], row)
            changed_columns = [column for column, old, new in comparisons if old != new]
            rows[name][key] = tuple(row)
            updated_keys.add((name, key))
        outcomes.append((line_id, name, status, key, changed_columns))
    return outcomes, {
        **tables,
        **{name: list(rows[name].values()) for name in keyed_tables},
    }


def apply_feeds(tables: Tables) -> tuple[list[tuple], dict[str, list[tuple]]]:
    """Apply inserts, updates and requests; return outcomes and tables. Generated IDs are strings."""
    importer = ReferenceImporter(tables)
    lines = tables["import_lines"]
    statuses = importer.insert(lines)
    outcomes = [
        (
            "insert" if line_id in statuses else "skipped",
            line_id,
            name,
            statuses.get(line_id, "malformed"),
        )
        for line_id, _, name, operation, *_ in lines
        if operation != "update"
    ]
    tables = {name: list(rows) for name, rows in tables.items()}
    for name, table in STORED_TABLES.items():
        for line_id, (key, *rest) in importer.added[name].items():
            tables[name].append(
                (f"line {line_id}" if table.key and key is None else key, *rest)
            )

    update_outcomes, tables = apply_latest_updates(tables)
    outcomes = [
        (*row, None)
        for row in outcomes + [("update", *row[:3]) for row in update_outcomes]
    ]

    desk = ReferenceDesk(tables)
    desk_statuses = desk.serve(tables["desk_requests"])
    for seq, kind, _, _, _, copy_id, *_ in set(tables["desk_requests"]):
        checked_out = (kind, desk_statuses[seq]) == ("checkout", "accepted")
        outcomes.append(
            (
                "desk",
                seq,
                kind,
                desk_statuses[seq],
                desk.owners[copy_id] if checked_out else None,
            )
        )
    tables["loans"] = [
        *desk.loans.values(),
        *(("lent", *loan) for _, *loan in desk.checkouts),
    ]
    tables["loans_copies"] = desk.links + [
        ("lent", copy_id) for copy_id, *_ in desk.checkouts
    ]
    return outcomes, tables


def violates_constraint(field: Field, value: object, tables: Tables) -> bool:
    if value is None:
        return field.required
    try:
        _parse_value(field, str(value))
    except ValueError:
        return True
    allowed = (
        [row[0] for row in tables[field.parent]] if field.parent else field.allowed
    )
    return bool(allowed) and value not in allowed


_TYPE_PARSERS = {
    "bigint": (r"-?\d+", int),
    "int": (r"-?\d+", int),
    "decimal": (r"-?\d{1,8}(\.\d\d?)?", Decimal),
    "date": (r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "time": (
        r"(?!24)\d\d:\d\d:\d\d",
        lambda text: time.fromisoformat(text).isoformat(),
    ),
}


def _parse_value(field: Field, text: str) -> object:
    if text == "\\N" or (field.is_key and text == "DEFAULT"):
        return None
    if field.kind == "text":
        if len(text.rstrip(" ")) > field.max_length:
            raise ValueError(text)
        return text[: field.max_length]
    pattern, parse = _TYPE_PARSERS[field.kind]
    bits = {"bigint": 63, "int": 31}.get(field.kind)
    if not re.fullmatch(pattern, text, re.ASCII):
        raise ValueError(text)
    if bits and not -(2**bits) <= int(text) < 2**bits:
        raise ValueError(text)
    return parse(text)
