"""Plan a card campaign wave from the Silver tables and report its results after it has run."""

import json
import logging
from dataclasses import asdict, replace
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession

from cohortkit.functions.temporal import instant
from cohortkit.jobs.targeting import run_targeting
from cohortkit.operators.tabulation import literal_table
from cohortkit.plans import quality, targeting, wave
from cohortkit.runtime import materialize
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources import gold
from cohortkit.sources.files import child, write_text
from cohortkit.sources.reports import write_report, write_reports
from cohortkit.sources.silver import read_silver
from cohortkit.sources.status import changing

log = logging.getLogger(__name__)

_ASSIGNMENTS_SCHEMA = {
    "customer_id": "string",
    "reference_date": "timestamp",
    **gold.RANKING_COLUMNS,
    "arm": "string",
}


def get_recommended_snapshot(
    spark: SparkSession, silver_root: str, settings: Settings = DEFAULTS
) -> datetime | None:
    """Return the latest month start whose lookback window the stored feed covers, or None."""
    readiness = quality.snapshot_readiness(read_silver(spark, silver_root), settings)
    recommended = readiness.filter("is_recommended").first()
    return recommended and datetime.combine(recommended["snapshot"], time(), UTC)


def run_wave_planning(
    spark: SparkSession,
    silver_root: str,
    output_root: str,
    snapshot: datetime | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank candidates and assign them to arms as of a snapshot, by default the recommended one.

    Overwrites ``gold``, ``model``, ``assignments`` and ``settings.json`` under the output root and
    returns the stored assignments. ``settings`` provides the lookback window, label window and
    seed. If no snapshot is given or recommended, returns an empty DataFrame and leaves existing
    outputs unchanged.
    """
    snapshot = snapshot or get_recommended_snapshot(spark, silver_root, settings)
    if snapshot is None:
        log.warning("No wave planned: the feed covers the look-back of no month start")
        return literal_table(spark, [], _ASSIGNMENTS_SCHEMA)
    log.info("Planning the wave as of %s", snapshot)
    settings = replace(settings, snapshot=snapshot)
    gold_root = child(output_root, "gold")
    with changing(spark, output_root, "planning a wave"):
        run_targeting(
            spark, silver_root, gold_root, child(output_root, "model"), settings
        )
        arms = targeting.next_wave(gold.read_ranking(spark, gold_root), settings)
        assignments = arms.withColumn("reference_date", instant(snapshot)).select(
            *_ASSIGNMENTS_SCHEMA
        )
        settings_json = json.dumps(
            asdict(settings), indent=2, default=datetime.isoformat
        )
        write_text(spark, child(output_root, "settings.json"), settings_json)
        return write_report(assignments, output_root, "assignments")


def run_wave_readout(
    spark: SparkSession,
    wave_folder: str,
    report_root: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the assignment checks, summary by arm and period, and readout; return the readout.

    ``wave_folder`` contains the wave's three raw extracts. ``settings`` provides the period length
    and the label window.
    """
    extracts = wave.Wave.read(spark, wave_folder)
    checks = write_report(
        wave.assignment_checks(extracts), report_root, "wave_assignment_checks"
    )
    log.info("Assignments: %s", checks.first().asDict())
    panel = materialize(wave.arm_panel(extracts, settings))
    report_builders = {
        "wave_period_summary": lambda: wave.period_summary(panel),
        "wave_readout": lambda: wave.readout(panel),
    }
    return write_reports(spark, report_root, report_builders)["wave_readout"]
