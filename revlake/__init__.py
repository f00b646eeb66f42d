"""revlake: turn noisy product-review feeds into trusted analytics tables on Spark.

The library is a set of ``DataFrame -> DataFrame`` transforms and ``Column``
builders.  Field mappings, quality rules, the sentiment lexicon and the theme
taxonomy are data, and the review job in :mod:`revlake.plans.lakehouse` is one
composition of them.  Everything runs as Spark SQL expressions, joins and
aggregations; nothing is collected to the driver except bounded lookup tables
whose size is checked first.
"""

from revlake.settings import RunSettings

__all__ = ["RunSettings"]
