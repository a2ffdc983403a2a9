"""tollgauge: Spark jobs that audit the effect of an urban road toll on taxi trips.

The package is organised the way a Spark data team would lay out a pipeline:

* ``sources``   – declared-schema readers for the raw trip files and the small
                  dimension tables, GeoJSON and weather-payload parsing, result sinks.
* ``functions`` – ``Column`` builders shared by every job (wall-clock duration,
                  speed, ghost-trip rules, toll-area class, guarded statistics).
* ``operators`` – ``DataFrame -> DataFrame`` building blocks (compliance, fleet
                  share, speeds, tips, weather and demand, zones, geometry).
* ``plans``     – end-to-end jobs ``job(spark, data_dir)`` that read the tables,
                  compose operators and, where the job saves results, write them.
* ``streaming`` – Structured Streaming jobs over trip files as they arrive.
"""

from tollgauge.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
