"""tidewater: keyed sensor-stream analytics as plain Spark DataFrame functions.

Readings ``(seq, id, ts, vc)`` -- arrival number, sensor name, event time in
epoch seconds and water level -- flow through row transforms, per-key rolling
aggregates, time/count/session windows, watermark-based late-data handling,
per-window top-N rankings, stateful alerts, SQL views, broker (Kafka) input
and output, and keyed upserts.  Every operator takes and returns a
``DataFrame``; Spark plans and runs the work.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialize this package's functions by value when Spark ships them.

    Pandas-backed operators run functions defined here on executors.  With
    this registration, executors need only PySpark, not an installed copy of
    this package.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
