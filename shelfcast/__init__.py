"""Daily product sales forecasting on Apache Spark: predict which products will sell each day.

``plans`` and ``streaming`` contain the runnable jobs. They are composed from ``sources`` (I/O),
``operators`` (DataFrame transformations), ``functions`` (column expressions) and ``models``
(training and scoring).
"""

__version__ = "0.1.0"
