"""aerolog: indoor air-quality telemetry on Spark.

Sensor nodes send text readings of pressure, humidity, temperature, air
quality, CO2 equivalent and VOC.  This package turns landed request logs and
raw device sample logs into a date-partitioned readings table, and builds
time-zone-aware daily room overviews, chart-ready series and fleet analytics
from it, as batch DataFrame jobs or Structured Streaming queries.

Layout:

* ``sources``   - fixed-schema readers and partitioned writers.
* ``functions`` - column expressions (local time, exact means, form and
  base64 decoding, the message grammar).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - the continuous variants of the jobs.
"""

__version__ = "0.1.0"
