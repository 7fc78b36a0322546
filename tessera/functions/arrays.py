"""Array column expressions: validity checks, arg-max, softmax, padding.

All of them are built-in Spark expressions (higher-order functions over
arrays), so they run in the JVM with no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal or scientific literal: digits with an optional fraction (or a
# bare fraction), an optional sign and an optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(token) -> Column:
    """True when the string is a decimal or scientific number literal."""
    return _c(token).rlike(NUMBER_PATTERN)


def all_numbers(tokens) -> Column:
    """True when the array is non-empty and every element is a number literal."""
    t = _c(tokens)
    return (F.size(t) > 0) & F.forall(t, lambda x: x.rlike(NUMBER_PATTERN))


def to_doubles(tokens) -> Column:
    """Number literals as doubles.  ``try_cast`` keeps the expression safe
    even when Spark evaluates it ahead of the validity filter (common
    subexpressions are computed before the predicate that guards them)."""
    return F.transform(_c(tokens), lambda x: x.try_cast("double"))


def has_nan(values) -> Column:
    return F.exists(_c(values), lambda x: F.isnan(x))


def valid_vector(values, width=None) -> Column:
    """Non-null, free of NaN and, when ``width`` is given, exactly that long."""
    v = _c(values)
    cond = v.isNotNull() & ~has_nan(v)
    if width is not None:
        cond = cond & (F.size(v) == F.lit(width))
    return cond


def argmax(values) -> Column:
    """0-based index of the largest element; the lowest index wins ties."""
    v = _c(values)
    return (F.array_position(v, F.array_max(v)) - 1).cast("int")


def sum_exp_shifted(values) -> Column:
    """sum_j exp(x_j - max(x)), the softmax normaliser without overflow."""
    v = _c(values)
    m = F.array_max(v)
    return F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))


def log_sum_exp(values) -> Column:
    v = _c(values)
    return F.array_max(v) + F.log(sum_exp_shifted(v))


def softmax(values) -> Column:
    """Probabilities exp(x_j - max) / sum_i exp(x_i - max)."""
    v = _c(values)
    m = F.array_max(v)
    s = sum_exp_shifted(v)
    return F.transform(v, lambda x: F.exp(x - m) / s)


def one_hot(index, k: int) -> Column:
    """Dense length-k int indicator with 1 at ``index``; no class dropped."""
    i = _c(index)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda j: F.when(j == i, F.lit(1)).otherwise(F.lit(0)))


def pad_left(ids, length: int) -> Column:
    """Right-align ``ids`` in a zero-filled array of ``length``; longer
    inputs keep their last ``length`` ids.  Length 0 gives an empty array."""
    if length == 0:
        return F.slice(_c(ids), 1, 0)
    return F.slice(F.concat(F.array_repeat(F.lit(0), length), _c(ids)),
                   -length, length)


def top_k_indices(values, k: int) -> Column:
    """Array of struct(id, value) for the k largest values, largest first,
    lower id first among equal values."""
    v = _c(values)
    ranked = F.array_sort(F.transform(
        v, lambda x, i: F.struct((-x).alias("neg"), i.alias("id"), x.alias("value"))))
    return F.transform(F.slice(ranked, 1, k),
                       lambda s: F.struct(s["id"].alias("id"), s["value"].alias("value")))


def join_vector(values, sep: str = " ", trailing: bool = True) -> Column:
    """Values as text separated by ``sep``; with ``trailing`` each value is
    followed by the separator, as saved vector files are."""
    txt = F.array_join(F.transform(_c(values), lambda x: x.cast("string")), sep)
    return F.concat(txt, F.lit(sep)) if trailing else txt


def assemble(cols, bias: bool = False) -> Column:
    """Pack numeric columns into one array<double>, after a leading 1.0 when ``bias``."""
    values = [_c(c).cast("double") for c in cols]
    return F.array(*([F.lit(1.0)] if bias else []), *values)
