"""Jobs that derive alarms, diagnostics and corrections from anomaly scores."""

from pyspark.sql import DataFrame, SparkSession

from noonarc.layout import DAY_KEY, DIFFUSE
from noonarc.operators import alarms, baselines, discoveries, marks, shapes
from noonarc.operators.curves import fit_daily_curves
from noonarc.operators.faults import MIN_FAULT_DAYS, find_gain_faults
from noonarc.operators.features import daily_features
from noonarc.operators.gains import daily_gains
from noonarc.operators.timeline import (
    MIN_FROZEN_INSTANTS,
    MIN_FROZEN_SPAN,
    MIN_STALLED_SAMPLES,
    find_frozen_runs,
)
from noonarc.plans.inputs import feature_vectors
from noonarc.settings import DEFAULTS, Settings
from noonarc.sources.filesystem import require_paths_absent
from noonarc.sources.results import publish_table
from noonarc.sources.tables import read_samples, read_series, read_table
from noonarc.workspace import resolve_output_folder


def top_anomalous_days(
    spark: SparkSession, data_dir: str, *, count: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each instrument's most anomalous days.

    Keeps up to ``count`` rows of ``anomaly_scores`` per site, with the rank in ``place``.
    """
    return alarms.get_top_scores(_scores(spark, data_dir, settings), count)


def flag_anomalous_days(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the days that are outliers relative to their instrument's normal variation.

    Returns one row per scored day. ``departure`` is negative when the channel reads low. ``robust_z`` standardises it
    using the site's median and median absolute deviation, which are robust to a few faults.
    """
    return _get_flagged_scores(spark, data_dir, settings).select(
        *DAY_KEY, "departure", "robust_z", "flagged"
    )


def fleet_false_discovery_alarms(
    spark: SparkSession,
    data_dir: str,
    *,
    false_discovery_rate: float = 0.1,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Raise fleet-wide alarms with false discovery rate (FDR) control.

    Writes a table covering the same days as ``fleet_baseline_scores``. A day's ``p_value`` is the fraction of held-out
    training days with an error at least as large as its ``relative_error``, counting the day itself. Its ``q_value`` is
    the lowest FDR at which it is an ``alarm``. FDR control assumes that healthy test days are distributed like the
    training days.
    """
    errors = discoveries.fleet_errors(
        feature_vectors(spark, data_dir, settings), settings
    )
    return publish_table(
        discoveries.flag_alarms_by_fdr(errors, false_discovery_rate),
        resolve_output_folder(spark, output_dir, "alarms"),
    )


def instruments_to_inspect(
    spark: SparkSession,
    data_dir: str,
    *,
    false_discovery_rate: float = 0.1,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select instruments for inspection, controlling the false discovery rate (FDR) to limit unnecessary visits.

    Writes a table with one row per site in ``fleet_false_discovery_alarms``. ``p_value`` combines the site's daily
    p-values, and ``q_value`` is the lowest FDR at which the site is an ``alarm``. Each row also gives the count and
    dates of the contributing days.
    """
    errors = discoveries.fleet_errors(
        feature_vectors(spark, data_dir, settings), settings
    )
    sites = discoveries.select_instruments(
        discoveries.flag_alarms_by_fdr(errors, false_discovery_rate),
        false_discovery_rate,
    )
    return publish_table(sites, resolve_output_folder(spark, output_dir, "instruments"))


def unusual_shape_days(
    spark: SparkSession,
    data_dir: str,
    *,
    min_distance: float = 0.01,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find daily curves with outlier shapes, to detect faults that leave the amplitude normal.

    A shape is the midday curve divided by its mean. Returns one row per shape whose RMS distance to its nearest
    neighbour exceeds ``min_distance``, and identifies that neighbour. Candidate neighbours are the same channel's
    shapes on other days at any site.
    """
    return shapes.find_outlier_shapes(
        shapes.daily_shapes(read_series(spark, data_dir, DIFFUSE), settings),
        min_distance,
    )


def anomaly_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_gap_days: int = alarms.MAX_GAP_DAYS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Merge flagged days into fault episodes, allowing gaps for unscored cloudy days.

    Returns one row per episode, with its start, end, day count, mean departure and worst day. An episode ends at a
    healthy day or a gap of more than ``max_gap_days``.
    """
    return alarms.merge_episodes(
        _get_flagged_scores(spark, data_dir, settings), max_gap_days
    )


def alarm_causes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute each alarm to a channel, since a faulty predictor can also trigger an alarm.

    Returns one row per flagged day, with the channel whose ``own_gain`` is furthest from 1. ``cause`` is
    ``scored_channel``, ``other_channel``, or ``unexplained`` if every channel is within the gain tolerance.
    """
    samples = read_samples(spark, data_dir)
    fits = fit_daily_curves(samples.diffuse, settings)
    scores = baselines.score_sites(daily_features(samples, settings, fits), settings)
    flagged_scores = alarms.flag_scores(scores, settings.alarm_threshold)
    return alarms.explain_alarms(
        flagged_scores,
        daily_gains(fits),
        settings.label_channel,
        settings.gain_tolerance,
    )


def windowed_residual_sums(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_days: int = 7,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Sum scores over a window centred on each test day, to separate persistent faults from isolated outliers.

    Returns one row per scored day, aggregating the site's scored days within ``radius_days`` of it.
    """
    return alarms.sum_nearby_scores(_scores(spark, data_dir, settings), radius_days)


def score_contributions(
    spark: SparkSession, data_dir: str, *, count: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the features that contribute most to each day's prediction, to identify scores caused by a bad predictor.

    Returns ``count`` rows per scored day. ``contribution`` is the feature's slope times its deviation from its
    training mean.
    """
    site_baselines = baselines.train_site_baselines(
        feature_vectors(spark, data_dir, settings), settings
    )
    return baselines.top_contributions(
        baselines.score_test_days(site_baselines), count, settings
    )


def score_detection_quality(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the scores and alarms against technicians' fault reports.

    Returns one row per scored site, with counts of the days that were reported faulty, flagged, and both. ``auc`` is
    the probability that a faulty day scores higher than a healthy one, and is null unless both classes are present.
    """
    reports = read_table(spark, data_dir, "fault_reports")
    return alarms.evaluate_detection(
        _get_flagged_scores(spark, data_dir, settings), reports, settings.label_channel
    )


def correct_flagged_samples(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the scored channel's diffuse samples, with flagged days scaled to their predicted amplitude.

    Returns one row per sample, screened or not, with its ``factor`` and ``corrected`` reading. The factor is 1
    unless the day is flagged and the required factor is between 0.5 and 2. The source table is not modified.
    """
    diffuse = read_series(spark, data_dir, DIFFUSE)
    flagged_scores = _get_flagged_scores(spark, data_dir, settings)
    corrected_samples = alarms.rescale_flagged_days(
        diffuse, flagged_scores, settings.label_channel
    )
    return publish_table(
        corrected_samples, resolve_output_folder(spark, output_dir, "corrected")
    )


def publish_quality_marks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish every diffuse sample with its quality flags, so that downstream consumers can mask bad data.

    ``quality`` is a bitmask, 0 if no flag is set: 1 invalid time or reading, 2 unstable, 4 bad clock, 8 frozen, 16 in a
    gain fault period, 32 in an alarm episode, 64 reported by a technician. Writes the ``samples`` table and a
    ``report`` table of sample counts per channel and flag. The source tables are not modified.
    """
    folder = resolve_output_folder(spark, output_dir, "marked")
    require_paths_absent(spark, f"{folder}/samples", f"{folder}/report")
    samples = read_samples(spark, data_dir)
    reports = read_table(spark, data_dir, "fault_reports")
    fits = fit_daily_curves(samples.diffuse, settings)
    scores = baselines.score_sites(daily_features(samples, settings, fits), settings)
    findings = marks.Findings(
        find_frozen_runs(
            samples.diffuse, MIN_FROZEN_INSTANTS, MIN_FROZEN_SPAN, settings
        ),
        find_gain_faults(
            daily_gains(fits), reports, settings.gain_tolerance, MIN_FAULT_DAYS
        ),
        alarms.merge_episodes(
            alarms.flag_scores(scores, settings.alarm_threshold), alarms.MAX_GAP_DAYS
        ),
        reports,
    )
    samples_with_flags = publish_table(
        marks.flag_samples(samples.diffuse, findings, MIN_STALLED_SAMPLES, settings),
        f"{folder}/samples",
    )
    publish_table(marks.count_quality_flags(samples_with_flags), f"{folder}/report")
    return samples_with_flags


def _scores(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return baselines.score_sites(feature_vectors(spark, data_dir, settings), settings)


def _get_flagged_scores(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return alarms.flag_scores(
        _scores(spark, data_dir, settings), settings.alarm_threshold
    )
