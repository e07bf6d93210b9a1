"""riskloom: credit-default analytics as Spark DataFrame jobs.

The package profiles loan applications, rolls credit and payment histories up
to one row per applicant, builds gap-free numeric feature tables whose every
statistic is learned from the training applications only, trains and compares
default classifiers with ``pyspark.ml``, scores applicants in bulk or as a
stream, and reports thresholds, Shapley attributions, decline reasons and
approval rates by group.

Sub-packages:

* ``sources``   - declared table schemas, readers and writers.
* ``functions`` - column expressions and distributed statistics helpers.
* ``operators`` - DataFrame-to-DataFrame building blocks and fitted stages.
* ``plans``     - end-to-end jobs that read a folder of tables.
* ``streaming`` - Structured Streaming versions of the rollup and scoring jobs.
"""

__version__ = "0.1.0"
