"""Column expressions and distributed helpers shared by the operators."""

from turnstile.functions.columns import null_if_tokens, round_ratio, strip_ws, yes_flag

__all__ = ["null_if_tokens", "round_ratio", "strip_ws", "yes_flag"]
