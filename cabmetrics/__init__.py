"""cabmetrics: trip-record analytics on Spark.

Raw taxi trips go through validation, outlier removal and pickup-zone
enrichment (the trusted layer), gain time features (the refined layer), and
feed demand, zone-efficiency and data-quality reports.  Every operator is a
``DataFrame -> DataFrame`` or ``Column -> Column`` function built from Spark's
own expressions, so the same code runs on a sample or on a cluster.
"""

from cabmetrics.config import CleaningRules, DEFAULT_RULES

__all__ = ["CleaningRules", "DEFAULT_RULES"]
__version__ = "0.1.0"
