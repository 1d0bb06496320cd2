"""riskspark: consumer-lending risk analytics on Spark DataFrames.

Sub-packages:

* ``sources``   – reading the raw lending tables with declared schemas, CSV / JSON edges, sinks.
* ``functions`` – column expressions: bands, policy rules, finance formulas, JSON decoding.
* ``operators`` – reusable DataFrame operators: latest-per-key, as-of join, prefix-sum curves
  (AUC, KS, PR), PSI, binning, weight of evidence, profiling, stratified split, ledger replay.
* ``plans``     – the named jobs built from the operators (portfolio views, features, scorecard,
  training, scoring, monitoring, reporting, data quality).
* ``streaming`` – Structured Streaming jobs over score and payment feeds.
"""

__version__ = "0.1.0"
