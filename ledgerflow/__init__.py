"""ledgerflow: accounts-payable data jobs on Spark.

The package turns ERP master and document tables, raw JSON invoices and the
results of ERP voucher imports into extracts, staged invoices, voucher import
rows, reconciliation outcomes and reports. Every job is a DataFrame plan:

* ``sources``   - table readers with declared schemas, staging and JSON sinks.
* ``functions`` - reusable column expressions and table operators (paging,
  latest version per key, nesting, dense numbering, sketches, components).
* ``operators`` - the jobs themselves: extracts, intake, voucher mapping,
  reconciliation, reports and estimates.
* ``plans``     - end-to-end runs that read a folder of tables, run a job and
  write what it produces.
* ``streaming`` - intake and verdict counts over payload files as they land.
"""

__version__ = "0.1.0"
