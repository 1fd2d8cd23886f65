"""sensorlake: biosensor study analytics as Spark DataFrame transformations.

Every operation works on all studies and respondents at once, with the ids as
key columns; asking for one respondent is a filter.  Subpackages:

* ``sources``   -- readers for the study tables, annotated CSV and state files
* ``functions`` -- column expressions (polygon area, calibration, codes, number formats)
* ``operators`` -- catalog flattening, intervals, signal cutting and rebasing, AOI runs
* ``sinks``     -- partitioned table writes, annotated CSV, AOI metric records
* ``plans``     -- end-to-end jobs over a folder of study tables
* ``streaming`` -- the ingest and interval jobs as Structured Streaming queries
"""

__all__ = ["sources", "functions", "operators", "sinks", "plans", "streaming"]
