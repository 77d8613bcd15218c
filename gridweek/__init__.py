"""gridweek: Spark jobs for weekly electricity consumption and weather data.

The library is a set of DataFrame -> DataFrame operators and column
expressions (``gridweek.operators``, ``gridweek.functions``), readers and
writers (``gridweek.sources``), composed jobs that read a folder of tables
(``gridweek.plans``) and Structured Streaming jobs (``gridweek.streaming``).
"""

__version__ = "0.1.0"
