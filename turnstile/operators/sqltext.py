"""Text helpers for the DuckDB statements that state what the operators return."""


def exact_round(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half away from zero from the exact quotient; NULL on 0."""
    scale = 10 ** places
    return (f"(CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
            f"((2 * abs(CAST({num} AS HUGEINT)) * {scale} + abs({den})) // (2 * abs(CAST({den} AS HUGEINT))))"
            f" / {scale}.0 END)")
