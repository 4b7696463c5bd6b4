"""packledger: Spark jobs for a retail shop that sells garments in packs.

The package prices and validates orders with exact decimals, reserves and
restores pack stock, keeps a model -> colour -> pack catalogue searchable,
reports collected cash and open balances, rebuilds receipts from the values
frozen at sale time, converts a piece-based legacy catalogue into packs, audits
the ledger for consistency and throttles bursts of failed sign-ins.

Layout:

- ``sources``   typed table reads and writes, the mapping CSV, snapshots, backups
- ``functions`` column expressions shared by the operators (money, text, JSON)
- ``operators`` DataFrame-in, DataFrame-out logic
- ``plans``     jobs of ``(spark, path)`` that read a table folder and run operators
- ``streaming`` Structured Streaming versions of the continuous jobs
"""

__version__ = "0.1.0"
