from types import FunctionType

import pytest
from pyspark.cloudpickle import cloudpickle


@pytest.fixture(autouse=True)
def tasks_carry_their_code(monkeypatch):
    """Fail if package code is pickled by reference: executors without the package can't load it."""
    original_reducer = cloudpickle.Pickler.reducer_override

    def reduce_and_validate(pickler, obj):
        reduced = original_reducer(pickler, obj)
        if reduced is NotImplemented and isinstance(obj, type | FunctionType):
            assert not str(obj.__module__).startswith("criticlens"), obj
        return reduced

    monkeypatch.setattr(cloudpickle.Pickler, "reducer_override", reduce_and_validate)
