"""Operators that prepare text corpora for training language models.

Executors import this package where the driver's PYTHONPATH or working folder
holds it. Otherwise its functions are sent to them by value.
"""

import os
import sys
from pathlib import Path

from pyspark import cloudpickle

_ROOT = Path(__file__).resolve().parents[2]
_SHARED = [os.getcwd(), *filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))]

if _ROOT not in [Path(folder).resolve() for folder in _SHARED]:
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
