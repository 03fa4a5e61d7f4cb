"""phenoflow: find places that share a seasonal vegetation curve, on Spark.

The package turns raw gridded readings (for example satellite NDVI exports)
into clean daily series, smooths them, lets analysts select places on a map,
measures dynamic-time-warping distances between the selected curves, groups
them with HDBSCAN and reports each group's phenology.  Every operator takes
and returns Spark DataFrames, so the work is planned by Catalyst and spread
over the cluster.
"""

import sys

__all__ = ["sources", "operators", "functions", "plans", "streaming"]


def _ship_by_value() -> None:
    """Send the package's code to Python workers inside the pickled task functions.

    Executors then need no installed copy of the package; only NumPy,
    pandas and PyArrow, which PySpark's Arrow support needs anyway.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
