"""kontor: ERP data work as Spark DataFrame jobs.

Migration, validation and cleansing of multi-tenant business tables,
open-item ledger reconciliation, XML and spreadsheet order intake,
dispatch matching, procurement and invoice export. Every operator is a
DataFrame transformation; sinks are the only steps with effects.
"""

__version__ = "0.1.0"
