"""Churn analytics on Spark: load, profile, train, evaluate and monitor."""

from staycast.spec import FeatureSpec

__all__ = ["FeatureSpec"]
__version__ = "0.1.0"
