"""Lending rules, fee rates and domain constants for the library network."""

from datetime import date
from typing import NamedTuple

# Default as-of date for reports and fees.
DEFAULT_AS_OF = date(2024, 1, 15)

# Lending rules: loan duration, how far ahead a loan can be extended, and the maximum number of
# open loans per copy.
LOAN_TERM_DAYS = 20
EXTENSION_HORIZON_DAYS = 60
OPEN_LINK_LIMIT = 3

# Retention period for the borrower reference on a returned loan.
RETENTION_MONTHS = 24

# Genres, as stored in books.book_type.
SCHOOL_READING = "Lektira"
ART = "Umjetnička"
SCIENCE = "Znanstvena"
BIOGRAPHY = "Biografija"
PROFESSIONAL = "Stručna"
GENRES = (SCHOOL_READING, ART, SCIENCE, BIOGRAPHY, PROFESSIONAL)

# Roles, as stored in book_authors.authorship_type.
MAIN_AUTHOR = "Glavni"
SECONDARY_AUTHOR = "Sporedni"
AUTHOR_ROLES = (MAIN_AUTHOR, SECONDARY_AUTHOR)

# Age groups of readers, in completed years.
AGE_BANDS = ((0, 14), (15, 24), (25, 44), (45, 64), (65, 109))

# Report output labels, in Croatian.
GENDER_LABELS = {"M": "MUŠKI", "Ž": "ŽENSKI"}
GENDER_UNKNOWN = "NEPOZNATO"
GENDER_OTHER = "OSTALO"
BORROWED = "Posuđeno"
UNKNOWN = "Nepoznato"
NOTHING_OWED = "ČISTO"
EURO_SUFFIX = "e"
ZERO_FEE = "0.0e"


class DailyRate(NamedTuple):
    """Fee per day, in cents."""

    weekday: int
    weekend: int


# Fee rates. In summer (June to September) all genres share one rate; during the rest of the
# year school reading has its own rate.
SUMMER_FIRST_MONTH = 6
SUMMER_LAST_MONTH = 9
SUMMER_RATE = DailyRate(weekday=40, weekend=20)
SCHOOL_READING_RATE = DailyRate(weekday=50, weekend=50)
STANDARD_RATE = DailyRate(weekday=30, weekend=20)
