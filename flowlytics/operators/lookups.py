"""Look up the contacts, clinics and flows referenced by rosters and requests.

A phone or urn can be a hot key on either side of a join: the test line dominates the rosters, and
thousands of contacts may share a clinic's phone. Blank addresses never match.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.functions.arrays import string_array
from flowlytics.functions.text import is_non_empty
from flowlytics.operators.skew import join_lookup, join_salted
from flowlytics.operators.versions import first_per_key
from flowlytics.programme import STUDY_ARMS

STORED_ONLY = ("stored",)
STORED_THEN_LIVE = ("stored", "live")


def match_by_phone(
    df: DataFrame, contacts: DataFrame, row_key: str | None = None
) -> DataFrame:
    """Left join contacts on ``phone``, adding each match's ``contact_uuid`` (null if unmatched).

    ``row_key`` distinguishes rows that share a phone, to salt the join. Omit it if few rows do.
    """
    return _match_contacts(df, contacts, "phone", F.col("phone"), row_key)


def match_by_urn(
    df: DataFrame, contacts: DataFrame, row_key: str | None = None
) -> DataFrame:
    """Like ``match_by_phone``, but match the row's ``urn`` against each contact's first urn."""
    return _match_contacts(df, contacts, "urn", F.get("urns", 0), row_key)


def mark_known_urns(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Add ``is_known``: whether ``match_by_urn`` would find any contact for the row."""
    urns = contacts.dropna(subset="uuid").select(F.get("urns", 0).alias("urn"))
    known_urns = (
        urns.where(is_non_empty("urn")).distinct().withColumn("is_known", F.lit(True))
    )
    return join_lookup(df, known_urns, ["urn"]).fillna(False, "is_known")


def contacts_in_groups(contacts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Filter to the contacts that belong to at least one of ``groups``."""
    return contacts.where(F.arrays_overlap("groups.name", string_array(groups)))


def attach_arms(roster: DataFrame, clinics: DataFrame) -> DataFrame:
    """Add ``ext_cl_treatmentarm``, with one row for each arm that the row's clinic is listed in."""
    arms = clinics.where(is_non_empty("clues")).select(
        F.col("clues").alias("ext_clues"),
        F.col("cl_treatmentarm").alias("ext_cl_treatmentarm"),
    )
    return join_lookup(roster, arms.distinct(), ["ext_clues"])


def clinic_code() -> Column:
    """Return the contact's clinic code as ``clues``."""
    return F.try_element_at("fields", F.lit("ext_clues")).alias("clues")


def study_contacts(contacts: DataFrame, clinics: DataFrame) -> DataFrame:
    """Return the contacts whose clinic is in exactly one study arm, with ``clues`` and ``arm``."""
    arms = (
        clinics.where(
            is_non_empty("clues") & F.col("cl_treatmentarm").isin(*STUDY_ARMS)
        )
        .groupBy("clues")
        .agg(
            F.min("cl_treatmentarm").alias("arm"),
            F.max("cl_treatmentarm").alias("last_arm"),
        )
        .where(F.col("arm") == F.col("last_arm"))
        .drop("last_arm")
    )
    return join_lookup(contacts.select("*", clinic_code()), arms, ["clues"], "inner")


def resolve_flow_names(
    flows: DataFrame, listings: Sequence[str] = STORED_THEN_LIVE
) -> DataFrame:
    """Map each ``flow_name`` to the ``flow_uuid`` of its first row, trying listings in order."""
    candidates = flows.where(F.col("listing").isin(*listings))
    priority = F.array_position(F.lit(list(listings)), F.col("listing"))
    return first_per_key(candidates, ["name"], priority, "seq").select(
        F.col("name").alias("flow_name"), F.col("uuid").alias("flow_uuid")
    )


def find_flow_uuid(
    flows: DataFrame, name: str, listings: Sequence[str] = STORED_THEN_LIVE
) -> str | None:
    """Return the uuid of the flow with this name, or None if there is no match."""
    row = resolve_flow_names(flows, listings).where(F.col("flow_name") == name).first()
    return row and row["flow_uuid"]


def _match_contacts(
    df: DataFrame,
    contacts: DataFrame,
    join_key: str,
    address: Column,
    row_key: str | None,
) -> DataFrame:
    contact_addresses = contacts.select(
        address.alias(join_key), F.col("uuid").alias("contact_uuid")
    )
    return join_salted(
        df,
        contact_addresses.where(
            is_non_empty(join_key) & F.col("contact_uuid").isNotNull()
        ),
        [join_key],
        "left",
        split_left_by=row_key,
        split_right_by="contact_uuid",
    )
