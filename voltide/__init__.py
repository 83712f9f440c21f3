"""voltide: equity volatility analytics as composable Spark DataFrame operators.

Two families of results are built from landed market data:

* implied-volatility curves from end-of-day option quotes (call/put pairs, at-the-money
  volatility, smile slope, curve headers, nearest-maturity tables), and
* daily realized volatility from one-minute stock bars at several bucket widths,

together with the loading, auditing and incremental-write jobs around them.  Every
operator takes and returns DataFrames; the heavy lifting stays inside Spark's
optimizer and whole-stage code generation.
"""

__version__ = "0.1.0"
