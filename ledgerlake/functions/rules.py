"""Validity rules for payments, stated once and shared by every job.

Silver, the quarantine, the quality checks and the strict split all derive
from the ordered rule list below, so that they cannot drift apart.  Each rule
is ``(reason, predicate)``; a row is rejected with the first reason whose
predicate is true.  Predicates follow SQL three-valued logic, which is why a
row whose only fault is a NULL currency matches no rule and is not silver
either: the default rules keep that behaviour, the strict rules close it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO currency codes a payment may carry.
VALID_CURRENCIES = ["USD", "INR", "EUR", "GBP"]

# Amount bands: 'high' from 1000, 'medium' from 250, else 'low'.
HIGH_VALUE_AMOUNT = 1000.0
MEDIUM_VALUE_AMOUNT = 250.0
# Payments above this amount are listed for manual review.
OUTLIER_AMOUNT = 5000.0

KNOWN_FLAG = "known_customer"
UNKNOWN_CUSTOMER = "unknown_customer"


def _c(name: str) -> Column:
    return F.col(name)


def reject_rules(known_flag: str = KNOWN_FLAG, currencies: list[str] = VALID_CURRENCIES) -> list[tuple[str, Column]]:
    """Quarantine rules in priority order; ``known_flag`` is true for known customers."""
    return [
        ("missing_transaction_id", _c("transaction_id").isNull()),
        ("missing_customer_id", _c("customer_id").isNull()),
        ("missing_amount", _c("amount").isNull()),
        ("negative_amount", _c("amount") < 0),
        ("invalid_currency", ~_c("currency").isin(currencies)),
        ("invalid_timestamp", _c("transaction_ts").isNull()),
        (UNKNOWN_CUSTOMER, _c(known_flag).isNull()),
    ]


def strict_reject_rules(known_flag: str = KNOWN_FLAG, currencies: list[str] = VALID_CURRENCIES) -> list[tuple[str, Column]]:
    """Rules that leave no row undecided: empty ids, NaN amounts and NULL currencies fail."""
    amount = _c("amount")
    return [
        ("missing_transaction_id", _c("transaction_id").isNull() | (_c("transaction_id") == "")),
        ("missing_customer_id", _c("customer_id").isNull() | (_c("customer_id") == "")),
        ("missing_amount", amount.isNull() | F.isnan(amount)),
        ("negative_amount", amount < 0),
        ("invalid_currency", _c("currency").isNull() | ~_c("currency").isin(currencies)),
        ("invalid_timestamp", _c("transaction_ts").isNull()),
        (UNKNOWN_CUSTOMER, _c(known_flag).isNull()),
    ]


def first_failing_reason(rules: list[tuple[str, Column]]) -> Column:
    """The first reason whose predicate is true, else NULL (one CASE expression)."""
    reason, predicate = rules[0]
    expr = F.when(predicate, F.lit(reason))
    for reason, predicate in rules[1:]:
        expr = expr.when(predicate, F.lit(reason))
    return expr


def silver_condition(rules: list[tuple[str, Column]] | None = None) -> Column:
    """True for rows that every reject rule clears; false or NULL where a rule fails or cannot tell."""
    return reduce(lambda a, b: a & b, [~predicate for _, predicate in rules or reject_rules()])


def amount_band(amount: str | Column = "amount") -> Column:
    """'high' at or above 1000, 'medium' at or above 250, else 'low' (NaN is high)."""
    a = F.col(amount) if isinstance(amount, str) else amount
    return (
        F.when(a >= HIGH_VALUE_AMOUNT, F.lit("high"))
        .when(a >= MEDIUM_VALUE_AMOUNT, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def is_high_value(amount: str | Column = "amount") -> Column:
    a = F.col(amount) if isinstance(amount, str) else amount
    return a >= HIGH_VALUE_AMOUNT
