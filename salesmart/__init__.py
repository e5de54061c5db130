"""salesmart: a Spark-native pipeline for marketplace order-line reports.

The package profiles raw order-line extracts, cleans them (type repair, ordered
deduplication, median and mode imputation), loads them into a star schema with
repeatable upserts, and answers revenue questions by month, product, category,
region and shipping service level.  Every operator is a DataFrame-in,
DataFrame-out function, so Catalyst plans the whole job and the work runs on
the executors.
"""

__version__ = "0.1.0"
