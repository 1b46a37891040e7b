"""Revision analytics for versioned monthly time series, written for Spark.

A published monthly figure is revised after its first release.  From a log of
every published version, this package reconstructs what was known on any date,
lines up each month's first estimate with its later values, attaches an
industry hierarchy and measures the size, direction, volatility, seasonality,
distribution and cross-series correlation of the revisions.  Every operator
takes and returns Spark DataFrames, so one call covers any number of series.
"""

__version__ = "0.1.0"
