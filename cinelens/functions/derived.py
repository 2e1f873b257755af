"""Derived film values, written as native Spark expressions.

Every function takes and returns a ``Column`` so that it stays inside
whole-stage code generation. All of them give the same answer with ANSI
mode on or off: casts that may fail use ``try_cast`` and divisions are
guarded, so bad input yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cinelens.schemas import FILM_FIELDS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade_bucket(release_date: Column | str) -> Column:
    """First three characters of the release date read as an integer.

    ``'1999-03-31'`` gives 199 and a bare year ``'1987'`` gives 198. An
    empty, NULL or non-numeric prefix (``'17/'`` of ``DD/MM/YYYY``) gives
    NULL. The decade itself is this value times ten.
    """
    return F.substring(_col(release_date), 1, 3).try_cast("int")


def decade_label(prefix: Column | str) -> Column:
    """Decade prefix 198 as the label ``'1980-1989'``; NULL stays NULL."""
    p = _col(prefix).cast("string")
    return F.concat(p, F.lit("0-"), p, F.lit("9"))


def rating_bucket(vote_average: Column | str, method: str = "text") -> Column:
    """The rating band a rating falls in.

    ``method="text"`` (the catalogue's established banding): the first
    character of the rating's text form, read as an integer. The text is
    Spark's own rendering of the double, so 7.8 gives 7, 10.0 gives 1 (its
    text starts with '1') and 0.0005, written ``5.0E-4``, gives 5. NULL,
    NaN and negative ratings give NULL.

    ``method="floor"``: the rating rounded down, so 10.0 gives 10 and
    0.0005 gives 0; NULL and NaN give NULL.
    """
    v = _col(vote_average)
    if method == "floor":
        return F.when(~F.isnan(v), F.floor(v).cast("int"))
    if method != "text":
        raise ValueError(f"unknown rating bucket method {method!r}")
    return F.substring(v.cast("string"), 1, 1).try_cast("int")


def rating_label(bucket: Column | str) -> Column:
    """Bucket 7 as ``'7.*'``, bucket 0 as ``'0'``, NULL as NULL."""
    b = _col(bucket)
    return F.when(b == 0, F.lit("0")).otherwise(F.concat(b.cast("string"), F.lit(".*")))


def language_count(spoken_languages: Column | str) -> Column:
    """Number of spoken-language elements, NULL elements and repeats included.

    A NULL array gives -1 and an empty one 0, whatever the ANSI setting.
    """
    return F.coalesce(F.array_size(_col(spoken_languages)), F.lit(-1))


def payback_ratio(revenue: Column | str, budget: Column | str) -> Column:
    """Revenue over budget as a double; NULL when either is NULL or the budget is 0."""
    b = _col(budget)
    return F.when(b != 0, _col(revenue).cast("double") / b.cast("double"))


def payback_index(revenue: Column | str, budget: Column | str) -> Column:
    """100 + 100 x revenue / budget: the payback formula, 200 at break-even."""
    return F.lit(100.0) + F.lit(100.0) * payback_ratio(revenue, budget)


def roi_pct(revenue: Column | str, budget: Column | str) -> Column:
    """Conventional return on investment in percent: 100 x revenue / budget - 100."""
    return F.lit(100.0) * payback_ratio(revenue, budget) - F.lit(100.0)


def format_one_decimal(value: Column | str) -> Column:
    """A double as text with one decimal, a dot and no digit grouping.

    Rounds the exact binary value half to even, so 0.25 gives '0.2',
    0.35 gives '0.3' and 6.45 gives '6.5'. NULL stays NULL.
    """
    return F.call_function("format_number", _col(value), F.lit("#0.0"))


def one_decimal_value(value: Column | str) -> Column:
    """The one-decimal label read back as a double: the value a bar plots."""
    return format_one_decimal(value).try_cast("double")


def scale_measure(value: Column | str, divisor: Column | float) -> Column:
    """A measure divided by a display divisor (500 films, 1,000 films, a million dollars)."""
    d = divisor if isinstance(divisor, Column) else F.lit(float(divisor))
    return _col(value) / d


def film_document(prefix: str | None = None) -> Column:
    """All 25 film fields packed into one struct, for whole-document comparison."""
    cols = [F.col(f if prefix is None else f"{prefix}.{f}").alias(f) for f in FILM_FIELDS]
    return F.struct(*cols)
