"""seqdock: sequencing-sample intake on Spark.

Find paired read files, register the samples not seen before, run an analysis on every
pending sample across the cluster, record outcomes, mark successes and report progress.
"""

__version__ = "0.1.0"
