"""String normalization, pattern matching and display formatting."""

# What the dashboard shows in place of a missing value.
PLACEHOLDER = "—"


def normalize_email(email: str) -> str:
    """Trim and lowercase an email address, returning null if the result is empty."""
    return f"nullif(lower(trim({email})), '')"


def matches_pattern(value: str, pattern: str) -> str:
    """Build a case-insensitive LIKE predicate in which a backslash may escape any character.

    Spark rejects a backslash before an ordinary character, so those backslashes are removed first.
    """
    return rf"{value} ILIKE regexp_replace({pattern}, r'(\\[%_\\])|\\(?s:(.))', '$1$2')"


def display_count(number: str) -> str:
    """Format a count with thousands separators, using the placeholder for null or 0."""
    return f"coalesce(format_number(nullif({number}, 0), 0), '{PLACEHOLDER}')"


def display_date(timestamp: str) -> str:
    """Format a timestamp as yyyy-MM-dd, using the placeholder for null."""
    return f"coalesce(date_format({timestamp}, 'yyyy-MM-dd'), '{PLACEHOLDER}')"
