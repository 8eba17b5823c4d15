"""civicflow: a Spark-native pipeline relating city service requests to daily weather.

Raw request deliveries and station readings are cleaned into staging relations,
joined into a daily mart, and summarised into data-quality checks, dashboard
measures and analyses.  Every step is a DataFrame -> DataFrame function; the
``plans`` package wires them to table locations.
"""

__version__ = "0.1.0"
