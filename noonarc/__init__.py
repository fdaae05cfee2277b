"""Anomaly detection for fleets of multi-channel solar radiometers, on Spark."""

from noonarc.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
