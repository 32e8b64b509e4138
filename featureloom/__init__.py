"""Feature engineering and a versioned feature store on Spark."""

from featureloom.learning.forest import ForestModel, ForestSettings
from featureloom.learning.trainer import ModelTrainer
from featureloom.session import get_session
from featureloom.sources.files import Location
from featureloom.store.feature_store import FeatureStore
from featureloom.store.setup import audit, set_up

__all__ = [
    "FeatureStore",
    "ForestModel",
    "ForestSettings",
    "Location",
    "ModelTrainer",
    "audit",
    "get_session",
    "set_up",
]
