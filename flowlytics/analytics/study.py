"""Analytics for the programme's cluster trial, which assigns each clinic to one of three arms."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlytics.functions.text import is_non_empty, matches
from flowlytics.operators.lookups import clinic_code, study_contacts
from flowlytics.operators.membership import eligible_groups
from flowlytics.operators.versions import latest_runs
from flowlytics.programme import STUDY_GROUPS
from flowlytics.sinks.outbox import GROUP_TARGET_KEYS, assign_batches, job_outbox
from flowlytics.sources.sheets import read_clinics
from flowlytics.sources.tables import read_table


def response_by_arm(
    contacts: DataFrame, clinics: DataFrame, run_versions: DataFrame
) -> DataFrame:
    """Compute the run response rate and its cluster-robust standard error for each arm.

    Outcomes are correlated within a clinic, so the error is based on between-clinic variance.
    """
    per_contact = (
        latest_runs(run_versions, F.col("contact.uuid"), "responded")
        .groupBy("uuid")
        .agg(F.count("*").alias("runs"), F.count_if("responded").alias("responded"))
    )
    per_clinic = (
        study_contacts(contacts, clinics)
        .join(per_contact, "uuid")
        .groupBy("arm", "clues")
        .agg(
            F.count("*").alias("contacts"),
            F.sum("runs").alias("runs"),
            F.sum("responded").alias("responded"),
        )
    )
    arm_window = Window.partitionBy("arm")
    arm_rate = F.sum("responded").over(arm_window) / F.sum("runs").over(arm_window)
    residuals = per_clinic.withColumn(
        "residual", F.col("responded") - arm_rate * F.col("runs")
    )
    clinic_count = F.count("*")
    run_count = F.sum("runs")
    adjusted_sum_squares = F.sum(F.col("residual") ** 2) * F.try_divide(
        clinic_count, clinic_count - 1
    )
    return residuals.groupBy("arm").agg(
        clinic_count.alias("clinics"),
        F.sum("contacts").alias("contacts"),
        run_count.alias("runs"),
        (F.sum("responded") / run_count).alias("response_rate"),
        (F.sqrt(adjusted_sum_squares) / run_count).alias("std_error"),
    )


def arm_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare response rates across study arms, accounting for clustering by clinic."""
    return response_by_arm(
        read_table(spark, data_dir, "contacts"),
        read_clinics(spark, data_dir),
        read_table(spark, data_dir, "flow_runs"),
    )


def arm_group_conflicts(contacts: DataFrame, clinics: DataFrame) -> DataFrame:
    """Return the group additions and removals that reconcile contacts with their clinic's arm."""
    participants = study_contacts(contacts.dropna(subset="uuid"), clinics)
    memberships = participants.withColumn("ext_cl_treatmentarm", F.col("arm")).select(
        F.col("uuid").alias("contact_uuid"),
        "arm",
        eligible_groups(STUDY_GROUPS).alias("wanted"),
        F.col("groups.name").alias("held"),
    )
    is_eligible = F.array_contains("wanted", F.col("group_name"))
    is_member = F.array_contains("held", F.col("group_name")).eqNullSafe(True)
    action = F.when(is_eligible, "add").otherwise("remove")
    return (
        memberships.withColumn("group_name", F.explode(F.lit(list(STUDY_GROUPS))))
        .where(is_eligible != is_member)
        .select("contact_uuid", "group_name", action.alias("action"), "arm")
    )


def arm_group_repairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find contacts whose groups don't match their clinic's arm, and request corrections."""
    contacts = read_table(spark, data_dir, "contacts")
    group_changes = arm_group_conflicts(contacts, read_clinics(spark, data_dir))
    batched = assign_batches(group_changes, GROUP_TARGET_KEYS)
    job_outbox(spark, out_dir, "arm_group_repairs").change_groups(batched)
    return batched.select(*group_changes.columns)


def training_by_clinic(reports: DataFrame, contacts: DataFrame) -> DataFrame:
    """Aggregate training reports by clinic and join the actual enrolment counts.

    Reports are deduplicated, and values that aren't 1 to 6 digits are summed as zero.
    """

    def sum_numeric(col_name: str) -> Column:
        value = F.trim(col_name)
        return F.sum(
            F.when(matches(value, "[0-9]{1,6}"), value.cast("long")).otherwise(0)
        )

    sessions = reports.drop("row_id").distinct().withColumn("clues", F.trim("clues"))
    reported_totals = (
        sessions.where(is_non_empty("clues"))
        .groupBy("clues")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.trim("se_hizo") == "1").alias("held"),
            F.count_if(F.trim("problemas_senal") == "1").alias("signal_problems"),
            sum_numeric("num_asistentes").alias("attendance"),
            sum_numeric("num_altas").alias("signups"),
            sum_numeric("num_celulares").alias("phones_delivered"),
        )
        .withColumn("signup_rate", F.try_divide("signups", "attendance"))
    )
    enrolment_counts = contacts.groupBy(clinic_code()).agg(
        F.count("*").alias("enrolled")
    )
    return reported_totals.join(enrolment_counts, "clues", "left").fillna(0, "enrolled")


def clinic_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each clinic's training sessions and compare reported with actual sign-ups."""
    contacts = read_table(spark, data_dir, "contacts")
    return training_by_clinic(read_table(spark, data_dir, "field_reports"), contacts)
