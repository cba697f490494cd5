"""Spark-native building blocks for labelled, multimodal clinical cohorts.

The package turns longitudinal hospital records (patients, admissions, ICU
stays, coded diagnoses, notes, chest X-rays, ECGs and echocardiograms) into
training-ready tables:

* ``sources``   - declared schemas and readers for the raw tables and report files
* ``functions`` - column expressions: strict time parsing, day gaps, code cleaning
* ``operators`` - generic DataFrame operators: interval joins, skew-safe
  next-row lookups, first-per-group, ordered list rollups, range-rule
  classification, keyed merges, profiling
* ``plans``     - the clinical jobs composed from those operators
* ``streaming`` - incremental note matching with Structured Streaming

Every job is a lazy ``DataFrame -> DataFrame`` function; only the ``sources``
readers and the writers in ``plans.build`` touch storage.
"""

__version__ = "0.1.0"
