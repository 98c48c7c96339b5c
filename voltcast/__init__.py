"""voltcast: weather-driven electricity load forecasting and forecast monitoring on Spark.

Every operator is a DataFrame-in, DataFrame-out function over many series at once.
Series are identified by key columns (``series_id`` for feeders, ``area`` for weather),
"today" is always an explicit ``as_of`` argument, and nothing is collected to the driver.

Sub-packages:

* ``sources``   - readers for raw feeds and landed payloads, snapshot and log writers.
* ``functions`` - column expressions (dates and zones, error measures, text parsing).
* ``operators`` - reusable relational operators: readings, daily series, weather,
  calendars, features, vintages, metrics and the model lifecycle.
* ``model``     - the additive trend + seasonality + regressor model, fitted per series.
* ``plans``     - named end-to-end jobs that read the stored tables of a folder.
* ``streaming`` - Structured Streaming forms of the incremental daily load jobs.
"""

__version__ = "0.1.0"
