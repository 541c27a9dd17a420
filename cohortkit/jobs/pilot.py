"""Evaluate the pilot using the Silver tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from cohortkit.operators.tabulation import literal_table
from cohortkit.plans import pilot, rollout
from cohortkit.runtime import concurrently, materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.layer import Layer
from cohortkit.sources.reports import write_reports
from cohortkit.sources.schemas import TABLE_COLUMNS
from cohortkit.sources.silver import read_silver

log = logging.getLogger(__name__)


def _count_loaded_rows(spark: SparkSession, silver: Layer) -> DataFrame:
    counts = [(table, silver[table].count()) for table in TABLE_COLUMNS]
    for table, count in counts:
        log.info("Loaded %s: %d rows", table, count)
    return literal_table(spark, counts, {"table_name": "string", "row_count": "bigint"})


def run_pilot_evaluation(
    spark: SparkSession,
    silver_root: str,
    report_root: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write campaign, activation, balance and period reports; return pre/post deltas per group.

    ``settings`` provides the control group's index date and the length of the pre and post periods.
    """
    silver = read_silver(spark, silver_root)
    row_counts_df, panel_df, contacts_df = concurrently(
        spark,
        [
            lambda: _count_loaded_rows(spark, silver),
            lambda: materialize(pilot.period_panel(silver, settings)),
            lambda: materialize(rollout.prior_contacts(silver, settings)),
        ],
    )
    reports = {
        "period_summary": lambda: pilot.period_summary(panel_df),
        "followup_coverage": lambda: rollout.followup_coverage(silver, settings),
        "activation_delay": lambda: rollout.activation_delay(silver),
        "activation_rates": lambda: rollout.activation_rates(silver),
        "contact_gap_summary": lambda: rollout.contact_gap_summary(contacts_df),
        "contact_alignment": lambda: rollout.contact_alignment(contacts_df),
        "audience_overlap": lambda: rollout.audience_overlap(silver, settings),
        "covariate_balance": lambda: pilot.covariate_balance(panel_df),
        "loaded_rows": lambda: row_counts_df,
        "pre_post_delta": lambda: pilot.deltas(panel_df),
    }
    return write_reports(spark, report_root, reports)["pre_post_delta"]
