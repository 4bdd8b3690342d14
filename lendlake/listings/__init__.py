"""Short listings that answer everyday questions at the desk and in the back office.

Like the reports, each takes a session and a source of tables, and has its SQL twin in `sql/`.
"""
