"""Cache serialized functions so that repeated jobs can ship them without pickling them again."""

from __future__ import annotations

import pickle
from collections.abc import Callable
from functools import cached_property
from typing import Any

from pyspark import cloudpickle


class SerializedFunction:
    """Decorator that serializes a function only once. Tasks receive the unwrapped function.

    Functions and their dependencies are pickled by value, so executors do not need this package
    installed. Repeating that serialization would add overhead to each of many small jobs.
    """

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __call__(self, *args: Any) -> Any:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._serialized,)

    @cached_property
    def _serialized(self) -> bytes:
        return cloudpickle.dumps(self._function)
