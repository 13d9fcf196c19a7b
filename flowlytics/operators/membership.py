"""Derive and update group memberships, represented as ``(contact_uuid, group_name)`` rows."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.functions.arrays import true_condition_names
from flowlytics.operators.skew import join_salted
from flowlytics.programme import GROUP_RULES

MEMBERSHIP_KEYS = ["contact_uuid", "group_name"]

# Group name -> column name -> allowed values.
GroupRules = Mapping[str, Mapping[str, Sequence[str]]]


def group_names() -> Column:
    """Return the distinct names of a contact's groups."""
    return F.array_distinct(F.array_compact("groups.name"))


def explode_memberships(contacts: DataFrame) -> DataFrame:
    """Explode contacts into one row per group membership."""
    return contacts.select(
        F.col("uuid").alias("contact_uuid"),
        F.explode(group_names()).alias("group_name"),
    )


def eligible_groups(groups: Sequence[str], rules: GroupRules = GROUP_RULES) -> Column:
    """Return an array of the ``groups`` whose rule the row matches. A row can match several."""

    def matches_rule(rule: Mapping[str, Sequence[str]]) -> Column:
        conditions = (F.col(column).isin(*allowed) for column, allowed in rule.items())
        return reduce(and_, conditions, F.lit(True))

    return true_condition_names({group: matches_rule(rules[group]) for group in groups})


def apply_actions(memberships: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply ``actions`` (at most one per membership), flagging added memberships as ``is_new``."""
    existing = memberships.withColumn("was_stored", F.lit(True))
    return (
        existing.join(
            actions.select(*MEMBERSHIP_KEYS, "action"), MEMBERSHIP_KEYS, "full"
        )
        .where(~F.col("action").eqNullSafe("remove"))
        .select(*MEMBERSHIP_KEYS, F.col("was_stored").isNull().alias("is_new"))
    )


def filter_effective_actions(contacts: DataFrame, actions: DataFrame) -> DataFrame:
    """Keep the actions (one per ``phone`` and group) that add a non-member or remove a member."""
    contacts_with_phone = contacts.dropna(subset=["uuid", "phone"]).select(
        F.col("uuid").alias("contact_uuid"), "phone", group_names().alias("held")
    )
    is_member = F.array_contains("held", F.col("group_name")).eqNullSafe(True)
    return (
        join_salted(
            contacts_with_phone, actions, ["phone"], split_left_by="contact_uuid"
        )
        .where(is_member == (F.col("action") == "remove"))
        .select(*MEMBERSHIP_KEYS, "action")
    )
