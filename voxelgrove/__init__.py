"""Find axons in large 3-D scans with an ensemble of tree models, on PySpark."""

import sys

from pyspark import cloudpickle

from voxelgrove.settings import (
    BoostingSettings,
    EnsembleSettings,
    ForestSettings,
    PatchShape,
)

__all__ = ["BoostingSettings", "EnsembleSettings", "ForestSettings", "PatchShape"]
__version__ = "0.1.0"

# Serialize the array helpers with the tasks that call them, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
