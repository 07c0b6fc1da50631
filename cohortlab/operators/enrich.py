"""Building the study's customer table from its raw sources.

A raw customer row carries a device id, a postcode, a birth date and the emoji the customer
picked. The device register gives the device's name, product line and release date (a line the
register leaves empty stays NULL: it is not guessed from the name), a postcode list maps each
postcode to a census subdivision, and the census gives the subdivision's median household income
and population. Enrichment left-joins these so that a customer missing from a source keeps its
row with NULLs, and reduces each source to one row per key first so that a key repeated in a
source cannot multiply customers.

The joins are plain equi-joins: Spark broadcasts a source whose size statistics fall under the
broadcast threshold and shuffles otherwise, and adaptive execution splits a hot join key.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Emoji skin tone modifiers U+1F3FB to U+1F3FF (Fitzpatrick types 1-2, 3, 4, 5 and 6) and the tone
# each one names; an emoji without a modifier has the default tone.
TONE_MODIFIERS = (
    ("\U0001F3FB", "light"),
    ("\U0001F3FC", "medium_light"),
    ("\U0001F3FD", "medium"),
    ("\U0001F3FE", "medium_dark"),
    ("\U0001F3FF", "dark"),
)
DEFAULT_TONE = "default"


def one_per_key(df: DataFrame, key: str, values: list[str]) -> DataFrame:
    """One row per non-NULL key, keeping the smallest value tuple so that reruns agree."""
    best = F.min(F.struct(*[F.col(v) for v in values])).alias("_best")
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"_best.{v}").alias(v) for v in values]))


def skin_tone(emoji: str | Column) -> Column:
    """Tone named by the first skin tone modifier in the text; ``default`` without one, NULL for NULL."""
    e = F.col(emoji) if isinstance(emoji, str) else emoji
    pos = [(F.instr(e, mark), tone) for mark, tone in TONE_MODIFIERS]
    first = F.least(*[F.when(p > 0, p) for p, _ in pos])
    out = F.when(e.isNull(), F.lit(None).cast("string"))
    for p, tone in pos:
        out = out.when(p == first, F.lit(tone))
    return out.otherwise(F.lit(DEFAULT_TONE))


def age_years(birth_date: str | Column, as_of: str | _dt.date) -> Column:
    """Completed years on ``as_of``, a birthday on that day included; NULL for a later birth."""
    day = as_of if isinstance(as_of, _dt.date) else _dt.date.fromisoformat(as_of)
    born = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    birthday_ahead = F.month(born) * 100 + F.day(born) > day.month * 100 + day.day
    return F.when(born <= F.lit(day), day.year - F.year(born) - birthday_ahead.cast("int")).cast("double")


def postcode_key(postcode: str | Column) -> Column:
    """A postcode as it compares: without spaces and in one case."""
    return F.replace(F.upper(postcode), F.lit(" "), F.lit(""))


def enrich_customers(raw: DataFrame, devices: DataFrame, postcodes: DataFrame, census: DataFrame,
                     as_of: str | _dt.date) -> DataFrame:
    """Customer table with device, line, area, income, population, age and skin tone.

    ``raw``: cust_id, sex, dev_id, postcode, birth_date, emoji. ``devices``: dev_id, device_name,
    line, released. ``postcodes``: postcode, csduid. ``census``: csduid, hhld_median_inc, population.
    Every raw row is kept, repeats included. Postcodes match regardless of spaces and case; one listed with several
    areas belongs to the smallest csduid.
    """
    dev = one_per_key(devices, "dev_id", ["device_name", "line", "released"])
    area = one_per_key(postcodes.withColumn("postcode", postcode_key("postcode")), "postcode", ["csduid"])
    facts = one_per_key(census, "csduid", ["hhld_median_inc", "population"])
    joined = (raw.withColumn("postcode", postcode_key("postcode")).join(dev, "dev_id", "left")
              .join(area, "postcode", "left")
              .join(facts, "csduid", "left"))
    return joined.select(
        "cust_id", "sex", "dev_id", "device_name", "line", "released",
        "csduid", "hhld_median_inc", "population",
        age_years("birth_date", as_of).alias("age"),
        skin_tone("emoji").alias("skin_tone"),
    )
