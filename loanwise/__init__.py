"""Loan data quality and credit scoring on Apache Spark.

The package turns a wide loan extract into cleaned borrower, loan, repayment and
credit-history tables, quarantines borrowers whose key repeats, and gives every
remaining borrower a weighted score with a grade from A to F. Every step is a lazy
``DataFrame -> DataFrame`` function built from Spark's own functions; I/O happens
only at the edges (``loanwise.sources``) and in the batch job (``loanwise.plans``).
"""

__version__ = "0.3.0"
