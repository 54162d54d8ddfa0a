"""exprflow: gene-expression analytics on Spark.

The library turns landed gene-count files and microarray intensities into
long ``(feature, sample, value)`` DataFrames, filters and normalises them,
tests for differential expression with false-discovery control, computes
all-pairs similarities and builds co-expression networks. Every step is a
``DataFrame -> DataFrame`` function so that Catalyst plans the whole chain.
"""

from exprflow.session import build_session, shared_dir
from exprflow.tables import read_table

__all__ = ["build_session", "shared_dir", "read_table"]
