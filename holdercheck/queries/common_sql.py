"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

NOW = "TIMESTAMP '2025-07-01 00:00:00'"
WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
FINISHED = "status NOT IN ('pending', 'processing')"


def trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def clean_text(expr: str, max_length: int) -> str:
    return f"left(nullif({trim(expr)}, ''), {max_length})"


def digits_only(expr: str) -> str:
    return f"regexp_replace({expr}, '[^0-9]', '', 'g')"


def zero_pad(expr: str, width: int) -> str:
    return f"(repeat('0', {width} - length({expr})) || {expr})"


def count(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def divide_half_up(numerator: str, denominator: str) -> str:
    return f"CAST((2::HUGEINT * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) AS BIGINT)"


def percent_label(numerator: str, denominator: str) -> str:
    return f"coalesce(printf('%.1f%%', round_even({numerator}::DOUBLE / nullif({denominator}, 0) * 100 * 10, 0) / 10), '-')"
