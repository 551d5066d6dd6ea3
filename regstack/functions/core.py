"""Column expressions: portable hashing, value checks, model families.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Model names grouped by algorithm family (used for reporting and ranking).
FAMILIES: dict[str, tuple[str, ...]] = {
    "linear": ("linear_regression", "ridge", "lasso", "elastic_net", "huber", "sgd"),
    "tree_ensemble": (
        "decision_tree",
        "random_forest",
        "extra_trees",
        "gradient_boosting",
        "adaboost",
        "bagging",
    ),
}


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def uniform_hash(key: Column) -> Column:
    """U(k): the first 8 hex digits of md5(k) as an unsigned int over 2^32.

    Portable across engines and independent of partitioning, so splits and
    folds are the same however the table is laid out.
    """
    return F.conv(F.substring(F.md5(key.cast("string")), 1, 8), 16, 10).cast(
        "double"
    ) / F.lit(4294967296.0)


def seeded_key(prefix: str, key: str | Column) -> Column:
    """The text ``prefix || key`` with the key written in decimal."""
    return F.concat(F.lit(prefix), col_of(key).cast("string"))


def finite(c: str | Column) -> Column:
    """True when the value is neither null nor NaN."""
    c = col_of(c)
    return c.isNotNull() & ~F.isnan(c)


def is_number(c: str | Column) -> Column:
    """True when the value is neither null, NaN nor infinite."""
    return F.coalesce(F.abs(col_of(c)) < F.lit(float("inf")), F.lit(False))


def nan_to_null(c: str | Column) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def to_double(text: str | Column) -> Column:
    """Decimal text to double; 'nan'/'inf' keep their meaning, junk is null."""
    return _text_to_double(col_of(text))


def _text_to_double(c: Column) -> Column:
    t = F.trim(c)
    # try_cast accepts 'NaN', 'Infinity' and signed forms; lower-case spellings
    # used by Python writers are mapped first.
    low = F.lower(t)
    return (
        F.when(low.isin("nan", "+nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "+inf", "infinity", "+infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
        .otherwise(t.try_cast("double"))
    )


def family_of(model: str | Column) -> Column:
    """Algorithm family of a model name: linear, tree_ensemble or other."""
    m = col_of(model)
    out = F.when(m.isin(*FAMILIES["linear"]), F.lit("linear"))
    out = out.when(m.isin(*FAMILIES["tree_ensemble"]), F.lit("tree_ensemble"))
    return out.otherwise(F.lit("other"))


def metric_value(metrics: str | Column, key: str) -> Column:
    """Value of one key of a metrics map; a missing key gives null."""
    return F.try_element_at(col_of(metrics), F.lit(key))


def canonical_params_text(params: str | Column) -> Column:
    """Canonical JSON-like text of a params map, keys sorted by code point.

    '{' + '"k": "v"' entries joined by ', ' + '}'; a null value is written
    as null without quotes.
    """
    entries = F.array_sort(F.map_entries(col_of(params)))
    parts = F.transform(
        entries,
        lambda e: F.concat(
            F.lit('"'),
            e["key"],
            F.lit('": '),
            F.when(e["value"].isNull(), F.lit("null")).otherwise(
                F.concat(F.lit('"'), e["value"], F.lit('"'))
            ),
        ),
    )
    return F.concat(F.lit("{"), F.array_join(parts, ", "), F.lit("}"))
