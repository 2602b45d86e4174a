"""Validation and normalisation of an organisation's contact details."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    trim,
    upper,
    when,
)

# A valid e-mail address as the HTML standard defines it for form fields.
_EMAIL_LOCAL_PART = r"[a-zA-Z0-9.!#$%&'*+/=?^_`{|}~-]++"
_DOMAIN_LABEL = r"[a-zA-Z0-9](?:[a-zA-Z0-9-]{0,61}[a-zA-Z0-9])?"
_EMAIL_PATTERN = rf"\A{_EMAIL_LOCAL_PART}@{_DOMAIN_LABEL}(?:\.{_DOMAIN_LABEL})*+\z"

# A Brazilian phone number: the optional country code 55, then area code and number.
_PHONE_PATTERN = r"\A(?:55)?([1-9][0-9]{9,10})\z"


def classify_email(email: Column) -> Column:
    """Classify as ``empty`` (allowed by the form), ``valid`` or ``invalid``; null stays null."""
    return (
        when(email == "", "empty")
        .when(email.rlike(_EMAIL_PATTERN), "valid")
        .when(email.isNotNull(), "invalid")
    )


def normalize_email(email: Column) -> Column:
    """Trim and lowercase an address; return null for a placeholder with no ``@``."""
    return when(email.contains("@"), lower(trim(email)))


def normalize_phone(phone: Column) -> Column:
    """Extract the 10 or 11 national digits from a phone number in any format; null if invalid."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return nullif(regexp_extract(digits, _PHONE_PATTERN, 1), lit(""))


def normalize_state_code(state_code: Column) -> Column:
    """Trim and uppercase a state code."""
    return upper(trim(state_code))
