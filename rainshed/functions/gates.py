"""Expressions that combine the two parts of a rainfall forecast: amount and occurrence."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(logit: str) -> Column:
    """Convert a logit to a probability. The result is exactly 0 if the exponential overflows."""
    return F.expr(f"1 / (1 + exp(-({logit})))")


def clip_negative(amount: str) -> Column:
    """Clip negative amounts to 0. Nulls are preserved, whereas `greatest` would turn them into 0."""
    return F.expr(f"if({amount} <= 0, 0, {amount})")


def hard_gate(amount: str, rain_expected: str) -> Column:
    """Return the amount, clipped at 0, if rain is expected and 0 otherwise. Used for evaluation."""
    return clip_negative(f"if({rain_expected}, {amount}, 0)")


def soft_gate(amount: str, probability: str) -> Column:
    """Return the amount weighted by the probability of rain, clipped at 0. Used for serving."""
    return clip_negative(f"({amount}) * ({probability})")


def rain_indicator(amount: str) -> Column:
    """Return 1 if the amount is positive and 0 otherwise."""
    return F.expr(f"if({amount} > 0, 1, 0)")


def log_loss(logit: str, amount: str) -> Column:
    """Return the numerically stable binary cross-entropy of a rain logit against the label `amount > 0`."""
    return F.expr(
        f"greatest(if({amount} > 0, -({logit}), {logit}), 0) + log1p(exp(-abs({logit})))"
    )
