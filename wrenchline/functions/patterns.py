"""Format rules for ids, contacts, plates and credentials (Java regex, unanchored).

Each rule passes when the pattern is found anywhere in the value (the rules
are substring checks, not whole-value matches), so e.g. a doubled '@' in an
email passes. The values below are the rules as defined; keep them exact.
"""

from __future__ import annotations

# ASCII word characters; Java's \w would otherwise follow the same set.
WORD = "[A-Za-z0-9_]"

# Location ids: S or D then four digits.
LOCATION = r"[SD]\d{4}"
# Distributor ids: D then four digits.
DISTRIBUTOR = r"D\d{4}"
# Service center telephone: digit, any char, 3 digits, any char, 3 digits, any char, 4 digits.
CENTER_PHONE = r"\d.\d{3}.\d{3}.\d{4}"
# Employee id: nine digits.
EMPLOYEE = r"\d{9}"
# Customer id: four digits.
CUSTOMER = r"\d{4}"
# Phone numbers of staff and customers: ddd-ddd-dddd or ten digits in a row.
PHONE = r"\d{3}-\d{3}-\d{4}|\d{10}"
# Customer email: word chars, '@', word chars, any char, word chars.
EMAIL = f"{WORD}*@{WORD}*.{WORD}*"
# Credentials: 8 to 32 of the allowed characters (customers may also use '$').
STAFF_SECRET = r"[A-Za-z0-9_!@#%&|:.~-]{8,32}"
CUSTOMER_SECRET = r"[A-Za-z0-9_!@#$%&|:.~-]{8,32}"
# License plate: three letters or digits, '-', four letters or digits.
PLATE = r"[A-Za-z0-9]{3}-[A-Za-z0-9]{4}"
# Labor charge types.
LABOR_TYPES = ("low", "high")
# Record ids: a letter and four digits.
PART = r"P\d{4}"
VISIT = r"H\d{4}"
ORDER = r"O\d{4}"
NOTICE = r"N\d{4}"
# Staff email domain; the dot is a regex wildcard as in the original rule.
DEFAULT_STAFF_DOMAIN = "crew.example"


def staff_email(domain: str = DEFAULT_STAFF_DOMAIN) -> str:
    """Word characters, then '@' and the staff domain."""
    return f"{WORD}*@{domain}"
