"""Queries that evaluate a later card wave. The folder also holds the wave's three raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from cohortkit.jobs.wave import run_wave_readout
from cohortkit.plans import profiling, wave
from cohortkit.plans.uplift import uplift_ranking
from cohortkit.queries.delivery import load_silver
from cohortkit.settings import DEFAULTS, Settings
from cohortkit.sources.bronze import read_delivery
from cohortkit.sources.files import create_scratch_folder
from cohortkit.sources.wave import WAVE_EXTRACTS, read_wave_delivery


def delivery_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the wave's cards and transactions and report schema drift from the first delivery."""
    initial_delivery = read_delivery(spark, folder)
    wave_delivery = read_wave_delivery(spark, folder)
    return profiling.schema_drift(initial_delivery, wave_delivery, WAVE_EXTRACTS)


def wave_assignment_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count invalid assignments by reason, and customers assigned to multiple arms."""
    return wave.assignment_checks(wave.Wave.read(spark, folder))


def wave_readout(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report cards issued, cards activated and change in activity per arm of a completed wave."""
    return run_wave_readout(
        spark, folder, create_scratch_folder(spark, "reports"), settings
    )


def wave_incrementality(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the intent-to-treat effect: the randomized arm's change minus the waitlist's."""
    return wave.incrementality(wave.Wave.read(spark, folder), settings)


def uplift_validation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pilot-predicted uplift with observed uplift in the randomized wave, per decile."""
    ranking_df = uplift_ranking(load_silver(spark, folder), settings)
    return wave.uplift_validation(wave.Wave.read(spark, folder), ranking_df, settings)
