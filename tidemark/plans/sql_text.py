"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

_WHITE_SPACE = r"[\t-\r\x1c-\x1f\x{85}\p{Z}]"


def strip_sql(expr: str) -> str:
    """Return SQL that strips leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^{_WHITE_SPACE}+|{_WHITE_SPACE}+$', '', 'g')"
