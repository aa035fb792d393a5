"""Experiment analysis, daily reporting and alerting for feed and messenger logs, on Spark."""

from feedlens.periods import Period
from feedlens.session import build_session

__all__ = ["Period", "build_session"]
