"""Runnable reports: one function per report, taking (spark, data_dir).

Each reads the landed tables of ``data_dir`` (see ``roadwatch.sources.tables``)
and returns the report as a lazy DataFrame.  The enforcement reports that are
delivered as files (speed fines, accidents, average-speed fines) also write
their headerless CSV folder under the shared work folder and return what was
written, read back with the report's schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadwatch.operators import accidents as acc
from roadwatch.operators import ahead
from roadwatch.operators import companions
from roadwatch.operators import enforcement as enf
from roadwatch.operators import jams
from roadwatch.operators import movement as mov
from roadwatch.operators import quality as qual
from roadwatch.operators import radar
from roadwatch.operators import section as sec
from roadwatch.operators import shifts
from roadwatch.operators import tracks
from roadwatch.operators import traffic as trf
from roadwatch.session import new_work_folder
from roadwatch.sources import lines as lns
from roadwatch.sources import sinks
from roadwatch.sources.tables import car_reports, control_sections, report_lines


def _delivered(spark: SparkSession, report: str, df: DataFrame) -> DataFrame:
    folder = new_work_folder(spark, report)
    sinks.write_report_csv(df, folder, report)
    return sinks.read_report_csv(spark, folder, report)


# -- the three enforcement reports -------------------------------------------------


def speed_fines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speed radar over car_reports, delivered as speedfines.csv."""
    return _delivered(spark, "speedfines", radar.speed_fines(car_reports(spark, data_dir)))


def accidents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident reporter over car_reports, delivered as accidents.csv."""
    return _delivered(spark, "accidents", acc.accidents(car_reports(spark, data_dir)))


def avg_speed_fines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average-speed control over car_reports, delivered as avgspeedfines.csv."""
    return _delivered(spark, "avgspeedfines", sec.avg_speed_fines(car_reports(spark, data_dir)))


def avg_speed_fines_all_sections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.avg_speed_fines_all_sections(
        car_reports(spark, data_dir), control_sections(spark, data_dir)
    )


# -- average-speed explanations ------------------------------------------------


def section_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.section_sessions(car_reports(spark, data_dir))


def section_session_members_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which section session each in-section report belongs to."""
    return sec.section_session_members(car_reports(spark, data_dir))


def section_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.section_coverage(car_reports(spark, data_dir))


def section_speeds_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.section_speeds(car_reports(spark, data_dir))


def section_travel_times_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return sec.section_travel_times(sec.section_speeds(car_reports(spark, data_dir)))


# -- accident explanations -------------------------------------------------------


def sliding_window_counts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.sliding_window_counts(car_reports(spark, data_dir))


def accident_hotspots_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.accident_hotspots(acc.accidents(car_reports(spark, data_dir)))


def accident_incidents_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return acc.accident_incidents(acc.accidents(car_reports(spark, data_dir)))


def stopped_vehicle_runs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.stopped_vehicle_runs(car_reports(spark, data_dir))


# -- enforcement summaries -------------------------------------------------------


def top_speeders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enf.top_speeders(radar.speed_fines(car_reports(spark, data_dir)))


def repeat_offenders_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = car_reports(spark, data_dir)
    return enf.repeat_offenders(radar.speed_fines(r), sec.avg_speed_fines(r))


def fines_by_highway_report(spark: SparkSession, data_dir: str) -> DataFrame:
    r = car_reports(spark, data_dir)
    return enf.fines_by_highway(
        r, radar.speed_fines(r), acc.accidents(r), sec.avg_speed_fines(r)
    )


def speed_fines_by_segment_hour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return enf.speed_fines_by_segment_hour(radar.speed_fines(car_reports(spark, data_dir)))


# -- traffic statistics ----------------------------------------------------------


def segment_minute_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.segment_minute_stats(car_reports(spark, data_dir))


def hourly_volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.hourly_volume(car_reports(spark, data_dir))


def approx_distinct_vehicles_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.approx_distinct_vehicles_hourly(car_reports(spark, data_dir))


def segment_speed_percentiles_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.segment_speed_percentiles(car_reports(spark, data_dir))


def lane_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.lane_usage(car_reports(spark, data_dir))


def vehicle_speed_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return trf.vehicle_speed_profile(car_reports(spark, data_dir))


def traffic_jams_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slow stretches of road that hang together in space and time."""
    return jams.traffic_jams(car_reports(spark, data_dir))


# -- movement --------------------------------------------------------------------


def vehicle_trips_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.vehicle_trips(car_reports(spark, data_dir))


def report_gaps_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.report_gaps(car_reports(spark, data_dir))


def direction_changes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.direction_changes(car_reports(spark, data_dir))


def speed_plausibility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return mov.speed_plausibility(car_reports(spark, data_dir))


def vehicle_zero_tracks_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports of the shared vehicle id 0, parted into single units."""
    return tracks.shared_vehicle_tracks(car_reports(spark, data_dir))


def vehicles_together_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of vehicles that are in the same places at the same times for most of their way."""
    return companions.vehicles_together(car_reports(spark, data_dir))


def speed_shifts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road segments whose normal speed has changed, and when."""
    return shifts.speed_shifts(car_reports(spark, data_dir))


# -- data quality ----------------------------------------------------------------


def dedup_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned report history, written as a Parquet table and read back."""
    folder = new_work_folder(spark, "dedup_reports")
    qual.dedup_reports(car_reports(spark, data_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def retransmissions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.retransmissions(car_reports(spark, data_dir))


def range_check_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports breaking a documented range, written to a quarantine table and read back."""
    folder = new_work_folder(spark, "quarantine")
    qual.range_check_reports(car_reports(spark, data_dir)).write.mode("errorifexists").parquet(
        folder
    )
    return spark.read.parquet(folder)


def report_quality_audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.report_quality_audit(car_reports(spark, data_dir))


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.late_arrivals(car_reports(spark, data_dir))


def shared_vehicle_ids_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return qual.shared_vehicle_ids(car_reports(spark, data_dir))


def stopped_vehicle_ahead_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest stopped vehicle ahead of each report."""
    return ahead.stopped_vehicle_ahead(car_reports(spark, data_dir))


# -- raw report lines ------------------------------------------------------------


def validate_report_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lns.validate_report_lines(report_lines(spark, data_dir))


def parse_valid_reports_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed reports of the valid lines; invalid lines are set aside with their verdict."""
    folder = new_work_folder(spark, "parsed_lines")
    judged = lns.judge_lines(report_lines(spark, data_dir))
    judged.write.mode("errorifexists").parquet(folder)
    stored = spark.read.parquet(folder)
    lns.rejects(stored).write.mode("errorifexists").parquet(f"{folder}-rejects")
    return lns.typed_fields(stored, ["line_id", "file_name"])


def line_verdicts_by_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lns.line_verdicts_by_file(report_lines(spark, data_dir))


def duplicate_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lns.duplicate_lines(report_lines(spark, data_dir))


# -- whole jobs ------------------------------------------------------------------


def three_report_job_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three-report job over report_lines into a fresh output folder."""
    from roadwatch.plans import jobs

    return jobs.three_report_job(
        spark, report_lines(spark, data_dir), new_work_folder(spark, "three-report-job")
    )


def three_report_job_strict_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-or-nothing job over report_lines; raises on the first invalid line."""
    from roadwatch.plans import jobs

    return jobs.three_report_job_strict(
        spark, report_lines(spark, data_dir), new_work_folder(spark, "strict-job") + "/"
    )


def alerts_csv_roundtrip_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from roadwatch.plans import jobs

    return jobs.alerts_csv_roundtrip(
        spark, car_reports(spark, data_dir), new_work_folder(spark, "alerts")
    )


def fines_ledger_merge_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the fines ledger upsert into a new, empty ledger."""
    from roadwatch.plans import jobs

    return jobs.fines_ledger_merge(
        spark, car_reports(spark, data_dir), new_work_folder(spark, "fines-ledger")
    )


def fine_corrections_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hourly delivery changes in the fines, from an empty store on."""
    from roadwatch.plans import corrections

    return corrections.fine_corrections(
        spark, car_reports(spark, data_dir), new_work_folder(spark, "fine-corrections")
    )


def vehicle_zero_fines_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fines of the units that share vehicle id 0, entered in a new, empty ledger."""
    from roadwatch.plans import shared_fines

    return shared_fines.fine_shared_vehicle(
        spark, car_reports(spark, data_dir), new_work_folder(spark, "shared-fines")
    )


def any_period_traffic_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summaries of all hourly deliveries in a new store, and the traffic of every period from them."""
    from roadwatch.plans import periods

    return periods.any_period_traffic(
        spark, car_reports(spark, data_dir), new_work_folder(spark, "traffic-summaries")
    )


def repair_rejected_lines_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair what can be repaired of the rejected lines, into a new table of reports."""
    from roadwatch.plans import repairs

    table = new_work_folder(spark, "repaired-lines")
    repairs.repair_rejected_lines(spark, report_lines(spark, data_dir), table)
    return repairs.recovered_reports(spark, table)


def fine_evidence_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reports that prove each fine of a newly built ledger."""
    return enf.fine_evidence(
        car_reports(spark, data_dir), fines_ledger_merge_run(spark, data_dir)
    )


def ingest_report_files_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every raw file into a new, empty reports table and return the table."""
    from roadwatch.plans import jobs

    table = new_work_folder(spark, "loaded-lines")
    jobs.load_report_files(spark, report_lines(spark, data_dir), table)
    return jobs.ingested_reports(spark, table)


def stream_late_report_drops_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports the streaming detectors refuse as too late, replayed over the history."""
    from roadwatch.operators import lateness

    return lateness.late_report_drops(car_reports(spark, data_dir))
