"""DuckDB SQL equivalents of this package's column expressions, for the tests' reference queries."""


def fold(text: str) -> str:
    """Return SQL that uppercases a string and trims trailing spaces."""
    return f"upper(rtrim({text}, ' '))"


def is_numeric_sql(text: str) -> str:
    """Return SQL that checks whether a string is a parseable amount."""
    return rf"regexp_full_match(trim({text}, ' '), '[+-]?([0-9]{{1,15}}(\.[0-9]*)?|\.[0-9]+)')"


def amount(text: str, scale: int = 2) -> str:
    """Return SQL that parses a string as a rounded decimal, or null if it is not numeric."""
    cast_sql = f"TRY_CAST(trim({text}, ' ') AS DECIMAL(38, 20))"
    return f"(CASE WHEN {is_numeric_sql(text)} THEN round({cast_sql}, {scale})::DECIMAL(18, {scale}) END)"


def parse_date_key_sql(text: str) -> str:
    """Return SQL that parses a yyyyMMdd key as a date, or null if invalid or before 1900."""
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]{{8}} *') AND {text} >= '1900' "
        f"THEN try_strptime(rtrim({text}, ' '), '%Y%m%d')::DATE END)"
    )


def week_ending_sql(date_expr: str) -> str:
    """Return SQL for the Saturday on or after a date."""
    return f"({date_expr} + (6 - dayofweek({date_expr}))::INTEGER)"


def total(expr: str, scale: int = 4, where: str = "true") -> str:
    """Return SQL for a filtered sum that defaults to 0 when there are no values."""
    return f"coalesce(sum({expr}) FILTER ({where}), 0)::DECIMAL(38, {scale})"


def latest_first_sql(tie_breakers: str) -> str:
    """Return a descending ORDER BY list: `loaded_at`, then the space-separated `tie_breakers`."""
    return ", ".join(
        f"{name} DESC NULLS LAST" for name in ["loaded_at", *tie_breakers.split()]
    )


def latest_per_key_sql(table: str, key: str, order_by: str) -> str:
    """Return a query that selects the first row per non-null key in the given order."""
    return (
        f"SELECT * FROM {table} WHERE {key} IS NOT NULL "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"
    )
