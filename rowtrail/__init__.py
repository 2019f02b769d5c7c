"""Record-level tracing of Spark pipelines.

Run a pipeline of DataFrame steps, capture each step's input and output as long
text cells, and answer for every record of a run, in one Spark plan, what each step
did to it: rows in and out, fields added, dropped or changed, where a join fanned
one row out into several, and how the record differs between two runs or code
versions. Pipelines can be replayed on a slice of their source chosen by a SQL
predicate, with every write kept under a scratch location.
"""

__version__ = "0.1.0"
