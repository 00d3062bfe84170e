"""riskframe: credit scorecards and supervised learning as Spark jobs.

Statistics are functions from DataFrame to DataFrame; learners keep their
training rows on the executors and bring only model-sized state (bin counts,
chosen splits, coefficients, weights) back to the driver, where it is compiled
into Column expressions for scoring.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Executors then need only PySpark, pandas and NumPy, not an installed
    copy of this package, so jobs run on any cluster session they are given.
    """
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:  # pragma: no cover - older PySpark without the hook
        pass


_ship_by_value()
