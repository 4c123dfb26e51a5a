"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator (``DataFrame`` in, ``DataFrame`` out) and the
job that applies it to a folder of tables. Functions that run inside tasks are
sent to the executors by value, so those need NumPy, pandas and PyArrow but not
this package.
"""

from tillroll.session import ship_by_value

ship_by_value(__name__)
