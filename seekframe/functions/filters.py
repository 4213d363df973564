"""Filter predicates with search-index semantics, as plain ``Column``s.

The semantics differ from SQL in a few deliberate ways:

* Numeric NULL is lower than every value, so ``<``, ``<=`` and "not in" keep
  NULL rows (``nulls="lowest"``, the default).  ``nulls="sql"`` gives plain
  SQL three-valued logic instead.
* Float comparisons are widened or narrowed by an absolute tolerance of
  ``FLOAT_TOLERANCE``; the bounds are computed as doubles on the driver.
* Date filters cut the *argument* to its midnight and compare it with the
  stored time as is.  Date-time filters work at one-second precision.
* For tags and texts an empty value (``""`` or ``None``) selects unset rows.
* Negation is set complement: a negated predicate keeps every row the
  positive one does not select, NULL rows included.

Every predicate is written against the bare column (``IS NULL OR ...``,
range bounds instead of truncating the column) so Catalyst can push it into
the Parquet scan.  Time predicates hold both for source columns that carry
sub-second digits and for search-table columns already cut to whole seconds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from seekframe.functions.text import all_of, any_of

# Absolute tolerance of float filters.
FLOAT_TOLERANCE = 0.00001
ONE_SECOND = dt.timedelta(seconds=1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_nulls(nulls: str) -> None:
    if nulls not in ("lowest", "sql"):
        raise ValueError("nulls must be 'lowest' or 'sql'")


# -- integers ---------------------------------------------------------------


def int_in(c: Column | str, values: Iterable[int]) -> Column:
    """Equals any of the values.  No values adds no filter."""
    vals = list(values)
    if not vals:
        return F.lit(True)
    return _col(c).isin(vals)


def int_not_in(c: Column | str, values: Iterable[int], nulls: str = "lowest") -> Column:
    """Equals none of the values; NULL is kept (it equals no value)."""
    _check_nulls(nulls)
    vals = list(values)
    if not vals:
        return F.lit(True)
    cond = ~_col(c).isin(vals)
    return _col(c).isNull() | cond if nulls == "lowest" else cond


def between(c: Column | str, lo, hi) -> Column:
    """Inclusive range; NULL never matches."""
    return _col(c).between(lo, hi)


def greater(c: Column | str, value, inclusive: bool = False) -> Column:
    """``>`` or ``>=``; NULL is the lowest value and so never matches."""
    return _col(c) >= value if inclusive else _col(c) > value


def less(c: Column | str, value, inclusive: bool = False, nulls: str = "lowest") -> Column:
    """``<`` or ``<=``; NULL is lower than every value and matches by default."""
    _check_nulls(nulls)
    cond = _col(c) <= value if inclusive else _col(c) < value
    return _col(c).isNull() | cond if nulls == "lowest" else cond


def is_null(c: Column | str) -> Column:
    return _col(c).isNull()


def not_null(c: Column | str) -> Column:
    return _col(c).isNotNull()


# -- floats -----------------------------------------------------------------


def float_range(c: Column | str, lo: float, hi: float, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Range widened by the tolerance on both ends."""
    return _col(c).between(float(lo) - tolerance, float(hi) + tolerance)


def float_in(c: Column | str, values: Iterable[float], tolerance: float = FLOAT_TOLERANCE) -> Column:
    """Approximately equals any of the values."""
    vals = list(values)
    if not vals:
        return F.lit(True)
    return any_of(float_range(c, v, v, tolerance) for v in vals)


def float_greater(c: Column | str, value: float, inclusive: bool = False, tolerance: float = FLOAT_TOLERANCE) -> Column:
    """``>= v - e`` or ``> v + e``."""
    v = float(value)
    return _col(c) >= v - tolerance if inclusive else _col(c) > v + tolerance


def float_less(
    c: Column | str, value: float, inclusive: bool = False, tolerance: float = FLOAT_TOLERANCE, nulls: str = "lowest"
) -> Column:
    """``<= v + e`` or ``< v - e``; NULL counts as lowest and matches by default."""
    _check_nulls(nulls)
    v = float(value)
    cond = _col(c) <= v + tolerance if inclusive else _col(c) < v - tolerance
    return _col(c).isNull() | cond if nulls == "lowest" else cond


# -- dates and times ----------------------------------------------------------


def midnight(value: dt.datetime | dt.date) -> dt.datetime:
    """The argument cut to its midnight, as a wall-clock time."""
    if isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime(value.year, value.month, value.day)


def whole_second(value: dt.datetime) -> dt.datetime:
    return value.replace(microsecond=0)


def ts_lit(value: dt.datetime) -> Column:
    """A wall-clock (``timestamp_ntz``) literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _second_eq(c: Column, t: dt.datetime) -> Column:
    # trunc_to_second(c) == t  <=>  t <= c < t + 1s
    return (c >= ts_lit(t)) & (c < ts_lit(t + ONE_SECOND))


def _second_range(c: Column, lo: dt.datetime, hi: dt.datetime) -> Column:
    return (c >= ts_lit(lo)) & (c < ts_lit(hi + ONE_SECOND))


def _second_greater(c: Column, t: dt.datetime, inclusive: bool) -> Column:
    return c >= ts_lit(t) if inclusive else c >= ts_lit(t + ONE_SECOND)


def _second_less(c: Column, t: dt.datetime, inclusive: bool) -> Column:
    return c < ts_lit(t + ONE_SECOND) if inclusive else c < ts_lit(t)


def date_equal(c: Column | str, day: dt.datetime | dt.date) -> Column:
    """Stored time (at one-second precision) equals the argument's midnight."""
    return _second_eq(_col(c), midnight(day))


def date_not_equal(c: Column | str, day: dt.datetime | dt.date) -> Column:
    """Complement of :func:`date_equal`; NULL is kept."""
    return _col(c).isNull() | ~date_equal(c, day)


def date_range(c: Column | str, lo: dt.datetime | dt.date, hi: dt.datetime | dt.date) -> Column:
    """Between the midnights of both arguments, inclusive, at one-second precision."""
    return _second_range(_col(c), midnight(lo), midnight(hi))


def date_greater(c: Column | str, day, inclusive: bool = False) -> Column:
    return _second_greater(_col(c), midnight(day), inclusive)


def date_less(c: Column | str, day, inclusive: bool = False, nulls: str = "lowest") -> Column:
    _check_nulls(nulls)
    cond = _second_less(_col(c), midnight(day), inclusive)
    return _col(c).isNull() | cond if nulls == "lowest" else cond


def datetime_equal(c: Column | str, t: dt.datetime) -> Column:
    return _second_eq(_col(c), whole_second(t))


def datetime_range(c: Column | str, lo: dt.datetime, hi: dt.datetime) -> Column:
    """Inclusive range at one-second precision."""
    return _second_range(_col(c), whole_second(lo), whole_second(hi))


def datetime_greater(c: Column | str, t: dt.datetime, inclusive: bool = False) -> Column:
    return _second_greater(_col(c), whole_second(t), inclusive)


def datetime_less(c: Column | str, t: dt.datetime, inclusive: bool = False, nulls: str = "lowest") -> Column:
    _check_nulls(nulls)
    cond = _second_less(_col(c), whole_second(t), inclusive)
    return _col(c).isNull() | cond if nulls == "lowest" else cond


# -- tags and booleans ---------------------------------------------------------


def _split_unset(tags: Iterable[str | None]) -> tuple[list[str], bool]:
    vals, unset = [], False
    for t in tags:
        if t is None or t == "":
            unset = True
        else:
            vals.append(t)
    return vals, unset


def tag_in(c: Column | str, tags: Sequence[str | None]) -> Column:
    """Scalar tag equals any value exactly; ``""``/``None`` selects unset rows.

    Unset is NULL in a search table and ``""`` in the source, so both count.
    """
    vals, unset = _split_unset(tags)
    if not vals and not unset:
        return F.lit(True)
    conds = []
    if vals:
        conds.append(_col(c).isin(vals))
    if unset:
        conds.append(_col(c).isNull() | (_col(c) == F.lit("")))
    return any_of(conds)


def tag_not_in(c: Column | str, tags: Sequence[str | None]) -> Column:
    """Complement of :func:`tag_in`."""
    if not list(tags):
        return F.lit(True)
    return ~F.coalesce(tag_in(c, tags), F.lit(False))


def _non_empty_elements(c: Column) -> Column:
    return F.filter(c, lambda x: x.isNotNull() & (x != F.lit("")))


def tags_holds_any(c: Column | str, tags: Sequence[str | None]) -> Column:
    """Tag list holds any value exactly; ``""``/``None`` selects lists with no tag."""
    vals, unset = _split_unset(tags)
    if not vals and not unset:
        return F.lit(True)
    conds = []
    if vals:
        conds.append(F.exists(_col(c), lambda x: x.isin(vals)))
    if unset:
        conds.append(F.coalesce(F.size(_non_empty_elements(_col(c))) == 0, F.lit(True)))
    return any_of(conds)


def tags_holds_none(c: Column | str, tags: Sequence[str | None]) -> Column:
    """Complement of :func:`tags_holds_any`: NULL and empty lists are kept."""
    if not list(tags):
        return F.lit(True)
    return ~F.coalesce(tags_holds_any(c, tags), F.lit(False))


def bool_is(c: Column | str, value: bool) -> Column:
    """Equals the value; NULL matches neither true nor false."""
    return _col(c) == F.lit(bool(value))


# -- references, keys, soft delete ---------------------------------------------


def refs_holds_any(c: Column | str, ids: Iterable[int]) -> Column:
    """Reference-id list holds any of the ids."""
    vals = [int(i) for i in ids]
    if not vals:
        return F.lit(True)
    return F.exists(_col(c), lambda x: x.isin(vals))


def refs_holds_none(c: Column | str, ids: Iterable[int]) -> Column:
    """Holds none of the ids; rows with no references are kept."""
    vals = [int(i) for i in ids]
    if not vals:
        return F.lit(True)
    return ~F.coalesce(refs_holds_any(c, vals), F.lit(False))


def visible(deleted: Column | str, show_deleted: bool = False) -> Column:
    """Hide soft-deleted rows unless asked; a NULL flag counts as live."""
    if show_deleted:
        return F.lit(True)
    return _col(deleted).isNull() | ~_col(deleted)


def live_source(fake_delete: Column | str = "fake_delete") -> Column:
    """Live rows of a source table whose soft-delete column is 0 when live."""
    return _col(fake_delete) == F.lit(0)


def negate(pred: Column) -> Column:
    """Set complement of a predicate: rows where it is false *or* NULL."""
    return ~F.coalesce(pred, F.lit(False))


def compose(*, ored_numeric: Sequence[Column] = (), anded: Sequence[Column] = ()) -> Column:
    """Combine per-field filter groups.

    Positive numeric filters on one field are ORed (pass them together in
    ``ored_numeric``); tag, text, negative and other-field filters are ANDed.
    No filter at all matches everything.
    """
    parts = []
    if ored_numeric:
        parts.append(any_of(ored_numeric))
    parts.extend(anded)
    return all_of(parts)
