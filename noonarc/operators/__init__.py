"""DataFrame-to-DataFrame transformations, independent of where their input is stored.

The main job, in order:
    ``lines``, ``screening``, ``curve_sums`` and ``curves``, ``daily``, ``features``, ``baselines``, ``alarms``
Other fits and models:
    ``short_curves``, ``robust``, ``intervals``, ``model_selection``, ``fleet``, ``pooled``, ``incomplete_days``,
    ``ml_pipeline``, ``regimes``
Additional analyses:
    ``discoveries``, ``shapes``, ``marks``
Calibration:
    ``gains``, ``areas``, ``faults``, ``photometry``
Audits:
    ``quality``, ``timeline``, ``clock_lag``, ``sketches``, ``residuals``, ``feature_stats``
Late-arriving and re-sent samples:
    ``running_summaries``, ``versions``
Building blocks for large and skewed groups:
    ``joins``, ``sieves``, ``medians``, ``lanes``, ``runs``, ``ordered``, ``factors``
"""
