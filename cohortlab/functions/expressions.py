"""Scalar Column expressions used by the experiment jobs.

Spark runs in ANSI mode, where a bad cast or a division by zero raises. The helpers here use
the ``try_`` forms so that dirty rows turn into NULL instead of failing the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def version_code(app_version: str | Column, parts: int = 3) -> Column:
    """Integer made by concatenating the first ``parts`` dot-separated parts of a version text.

    The parts are joined as text without trimming, so ``6.6.85`` gives 6685, ``6.7.0`` gives
    670 and ``6.5.100`` gives 65100. The result is NULL when a part is missing or the joined
    text is not all digits (``6.6``, ``6.6.x``, a leading space).
    """
    pieces = F.split(col(app_version), r"\.")
    joined = F.concat(*[F.get(pieces, i) for i in range(parts)])
    return F.when(
        (F.size(pieces) >= parts) & joined.rlike(r"^[0-9]+$"),
        joined.try_cast("bigint"),
    )


def meets_minimum(code: str | Column, client: str | Column, minimums: Mapping[int, int]) -> Column:
    """True when ``code`` reaches the minimum of its client; a NULL client, code or an unknown client fails."""
    cond = F.lit(False)
    for client_value, minimum in sorted(minimums.items()):
        cond = cond | ((col(client) == F.lit(client_value)) & (col(code) >= F.lit(minimum)))
    return F.coalesce(cond, F.lit(False))


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Difference of whole epoch seconds, ``end - start``; NULL when either side is NULL."""
    return F.unix_timestamp(col(end)) - F.unix_timestamp(col(start))


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double; NULL when the denominator is zero or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def prop(attribute: str | Column, key: str) -> Column:
    """Value of one key of a property map; NULL when the key is absent."""
    return F.try_element_at(col(attribute), F.lit(key))


def prop_decimal(attribute: str | Column, key: str) -> Column:
    """A property read as a decimal number; NULL for text that is not one (``n/a``, ``NaN``)."""
    return prop(attribute, key).try_cast("decimal(38,18)")


def recode_binary(c: str | Column, values, keep_null: bool = False) -> Column:
    """1 when the value is one of ``values``, else 0.

    With ``keep_null`` a NULL input stays NULL (an equality test); without it a NULL input
    gives 0 (a membership test).
    """
    member = col(c).isin(list(values)).cast("int")
    return member if keep_null else F.coalesce(member, F.lit(0))
