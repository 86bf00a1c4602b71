"""The formula vocabulary as Spark column expressions, and named formula columns.

Arithmetic follows the formula language: ``%`` is floor modulo (the sign follows the divisor),
division by zero gives a signed infinity instead of an error, and the variadic ``sum`` and
``product`` are null when any operand is. Everything stays a JVM-side expression.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The golden ratio, one of the formula language's constants.
PHI = (1 + math.sqrt(5)) / 2
INF = float("inf")


def _c(x) -> Column:
    return x if isinstance(x, Column) else (F.col(x) if isinstance(x, str) else F.lit(x))


def divide(a, b) -> Column:
    """a / b, with +inf for a zero divisor (a >= 0) and -inf for a negative numerator."""
    a, b = _c(a), _c(b)
    return (F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
            .when(b == 0, F.when(a < 0, F.lit(-INF)).otherwise(F.lit(INF)))
            .otherwise(a.cast("double") / b.cast("double")))


def floor_mod(a, b) -> Column:
    """Modulo whose sign follows the divisor: ``-1 % 3 = 2``."""
    a, b = _c(a), _c(b)
    return ((a % b) + b) % b


def power(a, b) -> Column:
    return F.pow(_c(a), _c(b))


def total(*xs) -> Column:
    """Variadic sum; null if any operand is null."""
    out = _c(xs[0])
    for x in xs[1:]:
        out = out + _c(x)
    return out


def product(*xs) -> Column:
    """Variadic product; null if any operand is null."""
    out = _c(xs[0])
    for x in xs[1:]:
        out = out * _c(x)
    return out


def ln(x) -> Column:
    """Natural log with IEEE edges: -inf at 0 and NaN below."""
    x = _c(x)
    return (F.when(x.isNull(), F.lit(None).cast("double")).when(x == 0, F.lit(-INF))
            .when(x < 0, F.lit(float("nan"))).otherwise(F.ln(x)))


def root(n, x) -> Column:
    """x ** (1 / n)."""
    return F.pow(_c(x), divide(F.lit(1.0), _c(n)))


def sec(x) -> Column:
    return divide(F.lit(1.0), F.cos(_c(x)))


def csc(x) -> Column:
    return divide(F.lit(1.0), F.sin(_c(x)))


def cot(x) -> Column:
    return divide(F.lit(1.0), F.tan(_c(x)))


def asec(x) -> Column:
    return F.acos(divide(F.lit(1.0), _c(x)))


def acsc(x) -> Column:
    return F.asin(divide(F.lit(1.0), _c(x)))


def acot(x) -> Column:
    return F.atan(divide(F.lit(1.0), _c(x)))


# Enough Euclid steps for any pair of 64-bit integers (Fibonacci bound).
EUCLID_STEPS = 92


def gcd(a, b) -> Column:
    """Greatest common divisor of the absolute values; gcd(0, b) = |b|."""
    a, b = F.abs(_c(a).cast("long")), F.abs(_c(b).cast("long"))
    init = F.struct(a.alias("x"), b.alias("y"))
    step = F.aggregate(F.sequence(F.lit(1), F.lit(EUCLID_STEPS)), init,
                       lambda acc, _: F.when(acc["y"] == 0, acc).otherwise(
                           F.struct(acc["y"].alias("x"), (acc["x"] % acc["y"]).alias("y"))))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("long")).otherwise(step["x"])


def lcm(a, b) -> Column:
    """a * b / gcd(a, b) (0 when both are 0)."""
    g = gcd(a, b)
    # g divides a, so the quotient is exact; it is formed from a / g to stay within 64 bits.
    return F.when(g == 0, F.lit(0).cast("long")).otherwise(
        F.call_function("div", _c(a).cast("long"), g) * _c(b).cast("long"))


def fact(n) -> Column:
    """n!, with 1 for n <= 0."""
    n = _c(n)
    return F.when(n.isNull(), F.lit(None).cast("long")).when(n <= 0, F.lit(1).cast("long")).otherwise(F.factorial(n))


def seeded_rand(seed: int, *keys) -> Column:
    """A uniform number in [0, 1) that depends on the seed and the row's keys only, however the rows are dealt out or read again."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), *map(_c, keys)), 11)
    return bits / F.lit(float(1 << 53))


def rand_int(bound) -> Column:
    """A random whole number from 0 to ``bound`` - 1."""
    return F.floor(F.rand() * _c(bound)).cast("int")


def constant_sum() -> Column:
    """e + pi + phi."""
    return F.lit(math.e + math.pi + PHI)


# Named formula columns.

_IDENT = re.compile(r"`([^`]+)`|\b([A-Za-z_][A-Za-z0-9_]*)\b")
_STRING = re.compile(r"'(?:[^'\\]|\\.)*'|\"(?:[^\"\\]|\\.)*\"")


def references(expression: str) -> set[str]:
    """Identifiers a SQL expression mentions (string literals excluded)."""
    text = _STRING.sub(" ", expression)
    return {m.group(1) or m.group(2) for m in _IDENT.finditer(text)}


def dependency_levels(formulas: Mapping[str, str]) -> list[list[str]]:
    """Formulas grouped so that each level only refers to inputs and earlier levels.

    Raises ``ValueError`` on a cycle.
    """
    deps = {n: {r for r in references(e) if r in formulas and r != n} | ({n} if n in references(e) else set())
            for n, e in formulas.items()}
    levels, done = [], set()
    while len(done) < len(formulas):
        ready = [n for n in formulas if n not in done and deps[n] <= done]
        if not ready:
            raise ValueError(f"cyclic formulas: {sorted(set(formulas) - done)}")
        levels.append(ready)
        done.update(ready)
    return levels


def derive_columns(df: DataFrame, formulas: Mapping[str, str], hidden: Sequence[str] = ()) -> DataFrame:
    """Append named Spark SQL formulas that may refer to inputs and to each other in any order.

    An input column shadows a formula of the same name. Each dependency level is one
    ``withColumns``; names Spark cannot resolve raise ``AnalysisException`` while the plan is
    built, before any data is read. Output: the visible inputs, then the formulas as listed.
    """
    active = {n: e for n, e in formulas.items() if n not in df.columns}
    out = df
    for level in dependency_levels(active):
        out = out.withColumns({n: F.expr(active[n]) for n in level})
    visible = [c for c in df.columns if c not in set(hidden)]
    return out.select(*visible, *active.keys())
