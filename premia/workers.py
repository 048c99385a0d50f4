"""Python workers get this package's functions with each job.

Spark pickles a function of an importable module by name, so every executor
would need the package installed.  Registered packages are pickled by value
instead: nothing has to be installed, zipped or copied to a shared folder.
"""

from __future__ import annotations

from pyspark import cloudpickle


def send_by_value() -> None:
    """Pickle functions and classes of this package by value from now on (repeating it is harmless)."""
    import premia

    cloudpickle.register_pickle_by_value(premia)
