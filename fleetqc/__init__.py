"""Six Sigma quality and reliability analytics for equipment fleets on Apache Spark.

The package turns a fleet's telemetry, failure records and site weather into
control limits, run-rule alerts, process capability, Pareto rankings,
reliability and cost figures, data profiles and summary reports.  Every
operator is a lazy ``DataFrame -> DataFrame`` transformation; the named jobs in
:mod:`fleetqc.plans` read the fleet tables from a folder and compose them.

Layout:

* :mod:`fleetqc.sources` - fixed table schemas, readers, file export, crew uploads
* :mod:`fleetqc.functions` - column expressions shared by the operators
* :mod:`fleetqc.operators` - the analyses (SPC, capability, Pareto, reliability, ...)
* :mod:`fleetqc.plans` - named jobs of ``(spark, tables_dir) -> DataFrame``
* :mod:`fleetqc.streaming` - Structured Streaming ingest and monitoring
"""

__version__ = "0.1.0"
