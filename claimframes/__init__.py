"""claimframes: healthcare X12 EDI as Spark DataFrames.

Raw ASC X12 5010 files (837 claims, 835 remittances, 277 acknowledgments, 278 service
reviews) are decoded with built-in Spark expressions into a segment table, labelled with
their envelopes and loops, checked for structural faults, and gathered into typed,
joinable tables. Every step is a lazy DataFrame transformation; nothing passes through
the driver.
"""

__version__ = "0.1.0"
