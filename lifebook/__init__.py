"""Life-insurance portfolio analytics on Spark.

The package turns a book of term-assurance policies, its claim log and a
mortality assumption table into validated tables, actuarial measures and
reports.  Everything is expressed with the DataFrame API so that Catalyst can
push filters into the Parquet scans, prune columns, broadcast the small
assumption table and aggregate partially before any shuffle.

Layout:

* ``lifebook.functions``  - column expressions shared by every job (rating
  rules, cohort bands, exact date parsing, validation rules).
* ``lifebook.sources``    - schemas, raw readers, validating loaders,
  writers, type conformance and the SQL-dump export.
* ``lifebook.operators``  - DataFrame-to-DataFrame actuarial operators:
  life-table mathematics, pricing, experience analysis, claims handling,
  integrity checks and book maintenance.
* ``lifebook.plans``      - ready-made jobs of the form ``job(spark, data_dir)``
  that read the stored tables and return a result DataFrame.
* ``lifebook.streaming``  - Structured Streaming versions of the claim and
  new-business feeds.
"""

__version__ = "0.1.0"
