"""Event funnels attributed to experiment arms.

A funnel step is a rule over one event row: an event name plus exact property values. All
steps of all funnels over one event log are evaluated in a single scan: each event gets the
array of step ids it matches (one event can match several steps), the array is exploded,
rows are pre-aggregated to (step, order key, actor) before the shuffle, and only then joined
to the cohort's distinct (arm, order key) rows. Arms come out as rows of a long table, which
``pivot_funnel`` turns into one row per arm.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlab.functions.expressions import prop, prop_decimal

# De-duplication of matching events before they are counted.
PER_ACTOR_ORDER = "actor_order"  # one per distinct (actor, order); a NULL actor is one value
PER_ORDER = "order"              # one per distinct order
RAW = "none"                     # every matching event row, repeats included

# What the second count of a step counts.
EVENT_ACTORS = "event_actor"     # distinct non-NULL actor of the events
ORDERS = "order"                 # distinct order keys
COHORT_USERS = "cohort_user"     # distinct users of the cohort rows joined


@dataclass(frozen=True)
class Clause:
    """``event`` equal to a name, and each property equal to one of its allowed values."""

    event: str
    props: tuple = ()            # ((key, (value, ...)), ...)
    positive: tuple = ()         # keys whose value must read as a decimal number above 0

    def column(self, event_col: str, attr_col: str) -> Column:
        cond = F.col(event_col) == F.lit(self.event)
        for key, values in self.props:
            cond = cond & prop(attr_col, key).isin(list(values))
        for key in self.positive:
            cond = cond & (prop_decimal(attr_col, key) > 0)
        return cond


@dataclass(frozen=True)
class Step:
    name: str
    clauses: tuple               # any clause matching is enough
    dedupe: str = PER_ACTOR_ORDER

    def column(self, event_col: str, attr_col: str) -> Column:
        cond = F.lit(False)
        for clause in self.clauses:
            cond = cond | clause.column(event_col, attr_col)
        return F.coalesce(cond, F.lit(False))


@dataclass(frozen=True)
class Funnel:
    name: str
    steps: tuple
    actors: str = EVENT_ACTORS
    count_null_actor: bool = True   # False: rows whose actor is NULL do not count

    @property
    def step_names(self) -> list[str]:
        return [s.name for s in self.steps]


def _step_keys(funnels: Sequence[Funnel]) -> list[tuple[Funnel, Step]]:
    return [(f, s) for f in funnels for s in f.steps]


def match_steps(events: DataFrame, funnels: Sequence[Funnel], order_key: Column, actor: str,
                event_col: str = "event", attr_col: str = "attribute") -> DataFrame:
    """Pre-aggregated matches: one row per (funnel, step, order key, actor) with the event count.

    Events without an order key can never be attributed and are dropped here. The actor is
    set to NULL for steps that count orders only, so those steps collapse to one row per order.
    """
    keyed = events.select(order_key.alias("order_key"), F.col(actor).alias("actor"), event_col, attr_col)
    keyed = keyed.where(F.col("order_key").isNotNull())
    pairs = _step_keys(funnels)
    matched = F.filter(
        F.array(*[F.when(s.column(event_col, attr_col), F.lit(i)) for i, (_, s) in enumerate(pairs)]),
        lambda x: x.isNotNull(),
    )
    exploded = (keyed.select("order_key", "actor", matched.alias("ids"))
                .where(F.size("ids") > 0)
                .select("order_key", "actor", F.explode("ids").alias("step_id")))
    lookup = F.create_map(*[x for i, (f, s) in enumerate(pairs)
                            for x in (F.lit(i), F.array(F.lit(f.name), F.lit(s.name), F.lit(s.dedupe)))])
    labelled = exploded.select("order_key", "actor", F.element_at(lookup, F.col("step_id")).alias("lab"))
    labelled = labelled.select(
        F.col("lab")[0].alias("funnel"), F.col("lab")[1].alias("step"), F.col("lab")[2].alias("dedupe"),
        "order_key",
        F.when(F.col("lab")[2] == PER_ORDER, F.lit(None).cast(events.schema[actor].dataType))
        .otherwise(F.col("actor")).alias("actor"),
    )
    return labelled.groupBy("funnel", "step", "dedupe", "order_key", "actor").agg(
        F.count(F.lit(1)).alias("events"))


def attribute_to_arms(matches: DataFrame, cohort_keys: DataFrame, funnels: Sequence[Funnel]) -> DataFrame:
    """Join matches to the cohort's distinct (group_name, order_key[, cohort_user]) rows and count per arm.

    Returns the long table (funnel, step, group_name, event_count, actors).
    """
    joined = matches.join(cohort_keys, "order_key", "inner")
    counts_null = F.create_map(*[x for f in funnels for x in (F.lit(f.name), F.lit(f.count_null_actor))])
    actor_kind = F.create_map(*[x for f in funnels for x in (F.lit(f.name), F.lit(f.actors))])
    kind = F.element_at(actor_kind, F.col("funnel"))
    unit = F.when(F.col("dedupe") == RAW, F.col("events")).otherwise(F.lit(1)).cast("bigint")
    counted = F.when(F.element_at(counts_null, F.col("funnel")) | F.col("actor").isNotNull(), unit).otherwise(0)
    who = (F.when(kind == EVENT_ACTORS, F.col("actor").cast("string"))
           .when(kind == ORDERS, F.col("order_key").cast("string"))
           .otherwise(F.col("cohort_user").cast("string")))
    return (joined.select("funnel", "step", "group_name", counted.alias("n"), who.alias("who"))
            .groupBy("funnel", "step", "group_name")
            .agg(F.sum("n").cast("bigint").alias("event_count"),
                 F.count_distinct("who").alias("actors")))


def pivot_funnel(long: DataFrame, funnel: Funnel, count_suffix: str = "count",
                 actor_suffix: str | None = None) -> DataFrame:
    """One row per arm with ``<step>_<count_suffix>`` and ``<step>_<actor_suffix>`` columns.

    Steps with no joined row in an arm stay NULL. Conditional aggregation over the known step
    list keeps column names and order fixed.
    """
    actor_suffix = actor_suffix or {EVENT_ACTORS: "users", ORDERS: "orders", COHORT_USERS: "users"}[funnel.actors]
    rows = long.where(F.col("funnel") == funnel.name)
    aggs = []
    for s in funnel.step_names:
        aggs.append(F.max(F.when(F.col("step") == s, F.col("event_count"))).alias(f"{s}_{count_suffix}"))
        aggs.append(F.max(F.when(F.col("step") == s, F.col("actors"))).alias(f"{s}_{actor_suffix}"))
    return rows.groupBy("group_name").agg(*aggs)


def orders_reaching(matches: DataFrame, cohort_keys: DataFrame) -> DataFrame:
    """Per (funnel, step, arm): distinct cohort orders with at least one matching event."""
    arms = cohort_keys.select("group_name", "order_key").distinct()
    keys = matches.select("funnel", "step", "order_key").distinct()
    return (keys.join(arms, "order_key", "inner")
            .groupBy("funnel", "step", "group_name").agg(F.count(F.lit(1)).alias("reached")))
