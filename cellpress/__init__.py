"""cellpress: load partitioned relation tables into key-sorted, wide-column cell tables on Spark.

Datasets are keyed by declarative recipes, deduplicated per delivery
partition, unpivoted into one cell per column, staged as sorted files and
published as numbered loads whose latest value wins each cell.
"""

__version__ = "0.1.0"
