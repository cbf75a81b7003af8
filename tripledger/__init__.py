"""tripledger: Spark jobs for monthly taxi-trip records.

The library lands monthly trip files, merges them into raw and staging
tables, checks them against declared column rules, and computes revenue per
drop-off day, both as per-file formatted reports and as a numeric yearly
mart. Every transform is a lazy function from DataFrame to DataFrame built
from Spark's own operators, so the same code runs in local mode and on a
cluster; only the modules in ``sources`` touch storage.
"""

__version__ = "0.1.0"
