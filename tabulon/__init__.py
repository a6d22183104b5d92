"""tabulon: table profiling, cleaning, training and scoring as Spark jobs.

Every public function takes and returns Spark DataFrames (or writes them), so the
same code runs on a laptop session and on a cluster.  See README.md for the list
of jobs.
"""

__version__ = "0.1.0"
