"""Small immutable objects sent to Spark tasks: model parameters, feature ranges and settings."""

from assaynet.model.classifier import Classifier
from assaynet.model.network import ModelError, Network
from assaynet.model.run import Epoch, Run
from assaynet.model.scaler import Scaler
from assaynet.model.settings import StoppingLimits, TrainingSettings

__all__ = [
    "Classifier",
    "Epoch",
    "ModelError",
    "Network",
    "Run",
    "Scaler",
    "StoppingLimits",
    "TrainingSettings",
]
